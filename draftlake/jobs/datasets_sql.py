"""DuckDB reference queries for the dataset jobs whose results don't depend on a random seed."""

EXAMPLES = """
examples AS (
    SELECT * FROM saved_examples
    WHERE split IN ('train', 'test') AND result_binary IN (0, 1)
      AND len(blue_champions) = 5 AND len(red_champions) = 5
      AND list_count(blue_champions || red_champions) = 10
      AND list_has_all((SELECT list(champion_idx) FROM champions), blue_champions || red_champions)
)"""

SAVE_AND_LOAD_SPLITS_SQL = f"""WITH {EXAMPLES}
SELECT split, count(example_id) AS examples, count(*) FILTER (result_binary = 1) AS blue_wins,
       (count(example_id) + 11) // 12 AS batches,
       (count(example_id) - 12 * greatest(batches - 1, 0))::INT AS last_batch
FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN examples USING (split)
GROUP BY split"""

EXAMPLES_BY_POSITION_SQL = f"""WITH {EXAMPLES}
SELECT split, row_number() OVER (PARTITION BY split ORDER BY example_id) - 1 AS example_pos,
       example_id, blue_champions, red_champions, result_binary
FROM examples"""
