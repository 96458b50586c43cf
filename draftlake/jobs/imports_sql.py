"""What the import and merge jobs compute, in DuckDB SQL.

Files are read one character at a time: a character is inside quotes if an odd number of quotes
lead up to it. Unlike the jobs, this notices broken quoting only where a quote is left open.
"""

from draftlake.jobs.matches_sql import (
    MATCH_COLUMNS,
    MATCHES,
    PICKS,
    validated_games_sql,
)

CELLS = """
characters AS (
    SELECT file_id, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(content, '^\\x{FEFF}', '') || chr(10),
                                  '(?s)\\r\\n|.') AS letters
        FROM delivered_files
        WHERE (length(content) - length(replace(content, '"', ''))) % 2 = 0
    )
),
marked AS (
    SELECT *, sum((letter = '"')::INT) OVER (PARTITION BY file_id ORDER BY place) % 2 = 0 AS bare,
           bare AND ends_with(letter, chr(10)) AS ends_line,
           ends_line OR (bare AND letter = ',') AS ends_field
    FROM characters
),
fields AS (
    SELECT file_id, line, field,
           coalesce(string_agg(letter, '' ORDER BY place) FILTER (NOT ends_field), '') AS raw
    FROM (
        SELECT *, sum(ends_line::INT) OVER so_far - ends_line::INT AS line,
               sum(ends_field::INT) OVER so_far - ends_field::INT AS field
        FROM marked WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
    )
    GROUP BY file_id, line, field
),
records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
           list(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                ORDER BY field) AS cells
    FROM fields GROUP BY file_id, line HAVING count(*) > 1 OR max(raw) <> ''
),
opened AS (
    SELECT file_id, feed, received_at, top.cells AS header, records.record_no, records.cells
    FROM delivered_files
    JOIN records USING (file_id)
    JOIN (SELECT file_id, cells FROM records WHERE record_no = 0) top USING (file_id)
    WHERE len(records.cells) = len(top.cells)
)"""


def _header_contains_once_sql(*names: str) -> str:
    return " AND ".join(
        f"len([name FOR name IN header IF name = '{n}']) = 1" for n in names
    )


def _cells(*names: str) -> str:
    return ", ".join(
        f"nullif(cells[list_position(header, '{name}')], '') AS {name.lower()}"
        for name in names
    )


_PRO_NAMES = ("gameid", "league", "side", "position", "champion", "result")
_LADDER_NAMES = ("matchID", "teamID", "champion", "result")
_BOOLEAN = "'[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]'"
_INTEGER = "'-?[0-9]{1,18}'"
_NUMBER = "'-?[0-9]+([.][0-9]+)?'"

IMPORTED = f"""{CELLS},
pro_imported AS (
    SELECT * REPLACE (try_cast(result AS TINYINT) AS result)
    FROM (
        SELECT file_id, record_no, {_cells(*_PRO_NAMES)} FROM opened
        WHERE feed = 'pro' AND record_no > 0 AND {_header_contains_once_sql(*_PRO_NAMES)}
    )
    WHERE gameid || league || side || position || champion IS NOT NULL
      AND regexp_full_match(result, '-?[0-9]+') AND try_cast(result AS TINYINT) IS NOT NULL
),
ladder_opened AS (
    SELECT * FROM opened
    WHERE feed IN ('kr', 'na', 'eu', 'europe') AND {_header_contains_once_sql(*_LADDER_NAMES)}
),
ladder_imported AS (
    SELECT file_id, record_no, region, matchid, try_cast(teamid AS BIGINT) AS teamid, champion,
           lower(result) = 'true' OR regexp_matches(result, '[1-9]') AS result
    FROM (
        SELECT file_id, record_no, feed AS region, {_cells(*_LADDER_NAMES)}
        FROM ladder_opened WHERE record_no > 0
    ) texts
    WHERE regexp_full_match(coalesce(texts.teamid, '0'), {_INTEGER})
      AND (regexp_full_match(coalesce(texts.result, '0'), {_NUMBER})
           OR regexp_full_match(texts.result, {_BOOLEAN}))
)"""

DELIVERED_MATCHES = f"""{MATCHES}, {IMPORTED},
delivered_picks AS (
    SELECT file_id, 'pro' AS source, gameid, league, record_no AS line_no, side,
           result = 1 AS won, champion_idx
    FROM pro_imported LEFT JOIN champions USING (champion)
    UNION ALL
    SELECT file_id, region, matchid, 'KRChallenger', record_no,
           CASE WHEN teamid = 100 THEN 'Blue' WHEN teamid <> 100 THEN 'Red' END,
           result, champion_idx
    FROM ladder_imported LEFT JOIN ladder_names ON spelling = champion
    WHERE matchid IS NOT NULL
),
delivered_matches AS (
    SELECT file_id, source, gameid, {MATCH_COLUMNS}
    FROM ({validated_games_sql("delivered_picks", "file_id, source, gameid")}) WHERE reason IS NULL
)"""

PRO_CSV_IMPORT_SQL = f"WITH {IMPORTED} SELECT * FROM pro_imported"

LADDER_CSV_IMPORT_SQL = f"WITH {IMPORTED} SELECT * FROM ladder_imported"

CSV_FULL_IMPORT_SQL = f"""WITH {IMPORTED},
files AS (
    SELECT file_id, feed, header,
           CASE WHEN feed NOT IN ('pro', 'kr', 'na', 'eu', 'europe') THEN 'unknown_feed'
                WHEN content IS NULL THEN 'no_content'
                WHEN len(regexp_extract_all(content, '"')) % 2 = 1 THEN 'broken_quoting'
                WHEN feed = 'pro' AND {_header_contains_once_sql(*_PRO_NAMES)} THEN 'accepted'
                WHEN feed <> 'pro' AND {_header_contains_once_sql(*_LADDER_NAMES)} THEN 'accepted'
                ELSE 'bad_header' END AS status
    FROM delivered_files
    LEFT JOIN (SELECT file_id, cells AS header FROM records WHERE record_no = 0) USING (file_id)
),
imported AS (
    SELECT file_id, record_no, true AS is_pick FROM pro_imported
    UNION ALL
    SELECT file_id, record_no, true FROM ladder_imported
)
SELECT file_id, 0::BIGINT AS record_no, feed, status,
       CASE WHEN status = 'accepted' THEN header END AS fields
FROM files
UNION ALL
SELECT file_id, record_no, feed,
       CASE WHEN is_pick THEN 'pick'
            WHEN len(cells) <> len(header) THEN 'field_count'
            WHEN feed <> 'pro' OR NOT regexp_full_match(result, '-?[0-9]+') THEN 'bad_value'
            WHEN try_cast(coalesce(result, '0') AS TINYINT) IS NULL THEN 'bad_value'
            ELSE 'incomplete' END,
       cells
FROM (SELECT *, {_cells("result")} FROM files JOIN records USING (file_id))
LEFT JOIN imported USING (file_id, record_no)
WHERE status = 'accepted' AND record_no > 0"""

LATEST_DELIVERIES = f"""{DELIVERED_MATCHES},
latest AS (
    SELECT delivered_matches.* FROM delivered_matches JOIN delivered_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY source, gameid ORDER BY received_at DESC NULLS LAST, file_id DESC
    ) = 1
)"""

CSV_TO_STATISTICS_SQL = f"""WITH {LATEST_DELIVERIES},
kept AS (
    SELECT source, gameid, champion_idx, won,
           first_value(patch) OVER (PARTITION BY source, gameid ORDER BY line_no) AS patch,
           CASE WHEN position IN ('top', 'jng', 'mid', 'bot', 'sup') THEN position END AS position,
           CASE WHEN regexp_full_match(kills, '[0-9]{{1,9}}') THEN kills::INT END AS kills
    FROM delivered_picks SEMI JOIN latest USING (file_id, source, gameid)
    JOIN (
        SELECT file_id, record_no AS line_no, {_cells("patch", "position", "kills")} FROM opened
    ) USING (file_id, line_no)
)
SELECT source, patch, position, champion_idx, count(*) AS picks, count(*) FILTER (won) AS wins,
       avg(won::INT) AS win_rate,
       10 * count(DISTINCT gameid) / sum(count(*)) OVER (PARTITION BY source, patch) AS pick_rate,
       avg(kills) AS mean_kills
FROM kept GROUP BY source, patch, position, champion_idx"""

INFER_LADDER_SCHEMAS_SQL = f"""WITH {IMPORTED},
by_column AS (
    SELECT file_id, column_no, header[column_no] AS column_name,
           CASE WHEN record_no > 0 THEN nullif(cells[column_no], '') END AS cell
    FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no FROM ladder_opened)
)
SELECT file_id, column_no, column_name, count(cell) AS filled,
       CASE WHEN filled = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, {_BOOLEAN})) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, {_INTEGER})) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, {_NUMBER})) THEN 'float'
            ELSE 'string' END AS column_type
FROM by_column GROUP BY file_id, column_no, column_name"""

PRO_MATCHES_UPSERT_SQL = f"""WITH {DELIVERED_MATCHES}
SELECT gameid, {MATCH_COLUMNS}, file_id
FROM (SELECT * FROM matches UNION ALL BY NAME SELECT * FROM delivered_matches)
LEFT JOIN delivered_files USING (file_id)
WHERE source = 'pro'
QUALIFY row_number() OVER (
    PARTITION BY gameid ORDER BY received_at DESC NULLS LAST, file_id DESC NULLS LAST
) = 1"""

LADDER_REFETCH_UPSERT_SQL = f"""WITH {PICKS}
SELECT source AS region, gameid, {MATCH_COLUMNS}, fetched_at
FROM ({validated_games_sql("picks", "source, gameid, fetched_at")})
WHERE source <> 'pro' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY source, gameid ORDER BY fetched_at DESC NULLS LAST) = 1"""
