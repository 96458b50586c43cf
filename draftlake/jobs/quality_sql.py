"""DuckDB SQL equivalents of the data quality and vocabulary jobs."""

from string import ascii_lowercase, ascii_uppercase

from draftlake.jobs.matches_sql import (
    KEYED_MATCHES,
    MATCH_COLUMNS,
    MATCHES,
    PICKS,
    PRO_ROWS,
    validated_games_sql,
)

UNKNOWN_NAMES = """
spellings AS (
    SELECT champion AS spelling, champion, champion_idx FROM champions
    UNION ALL
    SELECT spelling, champion, champion_idx FROM champion_aliases JOIN champions USING (champion)
),
unknown_names AS (
    SELECT origin, champion AS name, count(*) AS picks, count(DISTINCT gameid) AS games,
           max(played_at) AS last_played
    FROM (
        SELECT 'pro' AS origin, champion, gameid, played_at FROM pro_picks
        WHERE champion NOT IN (SELECT champion FROM champions)
        UNION ALL
        SELECT 'ladder', champion, matchid, played_at FROM ladder_picks
        WHERE champion NOT IN (SELECT spelling FROM spellings)
    )
    GROUP BY origin, champion
)"""

# DuckDB computes edit distance in bytes, so first re-encode each pair as one byte per code point.
SUGGESTIONS = f"""{UNKNOWN_NAMES},
names AS (
    SELECT name, sum(picks)::BIGINT AS picks FROM unknown_names WHERE name <> '' GROUP BY name
),
distances AS (
    SELECT name, champion, champion_idx,
           translate(name, '{ascii_uppercase}', '{ascii_lowercase}') AS a,
           translate(spelling, '{ascii_uppercase}', '{ascii_lowercase}') AS b,
           levenshtein(
               array_to_string([chr(instr(a || b, c)::INT) FOR c IN string_split(a, '')], ''),
               array_to_string([chr(instr(a || b, c)::INT) FOR c IN string_split(b, '')], '')
           )::INT AS edits
    FROM names JOIN spellings ON abs(length(name) - length(spelling)) <= 2
),
suggestions AS (
    SELECT name, picks, champion, edits
    FROM names LEFT JOIN (SELECT * FROM distances WHERE edits <= 2) USING (name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY edits, champion_idx) = 1
)"""

REJECTED_GAMES_SQL = f"""WITH {MATCHES}
SELECT source, gameid, game_rows, blue_rows, red_rows, unknown_picks, reason
FROM judged WHERE reason IS NOT NULL"""

PRO_GAME_SIZE_CHECK_SQL = f"""WITH {PRO_ROWS}
SELECT (SELECT count(*) FROM pro_picks) AS rows_read,
       (SELECT count(*) FROM pro_rows) AS rows_kept,
       count(*) AS games,
       coalesce(sum(size), 0) = 10 * count(*) AS totals_ok,
       count(*) FILTER (size < 10) AS short_games,
       count(*) FILTER (size > 10) AS long_games
FROM (SELECT count(*) AS size FROM pro_rows GROUP BY gameid)"""

WINNER_DISAGREEMENTS_SQL = f"""WITH {PICKS},
claims AS (
    SELECT source, gameid,
           CASE WHEN side = 'Blue' AND won THEN 'Blue'
                WHEN side = 'Blue' AND NOT won THEN 'Red' END AS blue,
           CASE WHEN side = 'Red' AND won THEN 'Red'
                WHEN side = 'Red' AND NOT won THEN 'Blue' END AS red
    FROM picks
)
SELECT source, gameid,
       ['none', min(blue), 'both'][1 + count(DISTINCT blue)] AS blue_says,
       ['none', min(red), 'both'][1 + count(DISTINCT red)] AS red_says
FROM claims GROUP BY source, gameid
HAVING blue_says || red_says NOT IN ('BlueBlue', 'RedRed')"""

EXAMPLE_SHAPE_CHECK_SQL = """
WITH faults AS (
    SELECT split,
           blue_champions IS NULL OR red_champions IS NULL AS no_team,
           coalesce(len(blue_champions) <> 5 OR len(red_champions) <> 5, false) AS wrong_size,
           example_id IN (
               SELECT example_id
               FROM (SELECT example_id, unnest(list_concat(blue_champions, red_champions)) AS idx
                     FROM saved_examples)
               ANTI JOIN champions ON idx = champion_idx
           ) AS wrong_index,
           coalesce(result_binary NOT IN (0, 1), true) AS wrong_label
    FROM saved_examples
)
SELECT split, count(*) AS examples,
       count(*) FILTER (no_team) AS null_team,
       count(*) FILTER (wrong_size) AS bad_size,
       count(*) FILTER (wrong_index) AS bad_index,
       count(*) FILTER (wrong_label) AS bad_label,
       count(*) FILTER (NOT (no_team OR wrong_size OR wrong_index OR wrong_label)) AS well_formed,
       coalesce(split IN ('train', 'test'), false) AS split_allowed
FROM faults GROUP BY split"""

CROSS_SOURCE_GAMES_SQL = f"""WITH {KEYED_MATCHES}
SELECT gameid, list(source ORDER BY source) AS sources,
       count(DISTINCT (blue_text, red_text)) = 1 AS same_teams,
       count(DISTINCT result) = 1 AS same_winner
FROM keyed GROUP BY gameid HAVING count(*) > 1"""

UNKNOWN_CHAMPION_NAMES_SQL = f"WITH {UNKNOWN_NAMES} SELECT * FROM unknown_names"

SUGGEST_ALIASES_SQL = f"WITH {SUGGESTIONS} SELECT * FROM suggestions"

EXTEND_VOCABULARY_SQL = f"""WITH {SUGGESTIONS}
SELECT champion, champion_idx, false AS is_new FROM champions
UNION ALL
SELECT name, (SELECT max(champion_idx) FROM champions) + row_number() OVER (ORDER BY name), true
FROM suggestions WHERE champion IS NULL"""

OBSERVED_VOCABULARY_SQL = f"""WITH {PRO_ROWS}
SELECT champion, row_number() OVER (ORDER BY champion) - 1 AS champion_idx
FROM pro_rows GROUP BY champion"""

REPAIR_REJECTED_GAMES_SQL = f"""WITH {MATCHES}, {SUGGESTIONS},
firsts AS (
    SELECT 'pro' AS source, line_no, repeats
    FROM (
        SELECT * EXCLUDE (line_no), min(line_no) AS line_no, count(*) - 1 AS repeats
        FROM pro_picks GROUP BY ALL
    )
    UNION ALL
    SELECT region, line_no, repeats
    FROM (
        SELECT * EXCLUDE (line_no, fetched_at), min(line_no) AS line_no, count(*) - 1 AS repeats
        FROM ladder_picks GROUP BY ALL
    )
),
meant AS (
    SELECT source, line_no, champion_idx AS meant_idx
    FROM (
        SELECT 'pro' AS source, line_no, champion AS name FROM pro_picks
        UNION ALL
        SELECT region, line_no, champion FROM ladder_picks
    )
    JOIN suggestions USING (name) JOIN champions USING (champion)
),
repaired AS (
    SELECT * REPLACE (coalesce(champion_idx, meant_idx) AS champion_idx),
           picks.champion_idx IS NULL AND meant_idx IS NOT NULL AS renamed
    FROM picks JOIN firsts USING (source, line_no) LEFT JOIN meant USING (source, line_no)
    ANTI JOIN matches USING (source, gameid)
),
again AS ({validated_games_sql("repaired", "source, gameid")})
SELECT source, gameid, dropped_rows, renamed_rows, reason, {MATCH_COLUMNS}
FROM (
    SELECT source, gameid, sum(repeats)::BIGINT AS dropped_rows,
           count(*) FILTER (renamed) AS renamed_rows
    FROM repaired GROUP BY source, gameid
)
JOIN (SELECT source, gameid, reason FROM again) USING (source, gameid)
LEFT JOIN (SELECT * EXCLUDE (reason) FROM again WHERE reason IS NULL) USING (source, gameid)"""
