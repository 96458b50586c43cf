"""DuckDB SQL equivalents of the cleaning jobs, with CTEs that other queries reuse."""

PRO_ROWS = """
pro_rows AS (
    SELECT * FROM pro_picks
    WHERE gameid <> '' AND league <> '' AND side <> '' AND position <> '' AND champion <> ''
      AND result IS NOT NULL
)"""

LADDER_NAMES = """
ladder_names AS (
    SELECT spelling, champion_idx FROM champion_aliases JOIN champions USING (champion)
    UNION ALL
    SELECT champion, champion_idx FROM champions
    WHERE champion NOT IN (SELECT spelling FROM champion_aliases)
)"""

PICKS = f"""{PRO_ROWS}, {LADDER_NAMES},
picks AS (
    SELECT 'pro' AS source, gameid, league, line_no, side, result = 1 AS won,
           picked.champion_idx, banned.champion_idx AS ban_idx, position, patch, played_at
    FROM pro_rows
    LEFT JOIN champions picked ON picked.champion = pro_rows.champion
    LEFT JOIN champions banned ON banned.champion = pro_rows.ban
    UNION ALL BY NAME
    SELECT region AS source, matchid AS gameid, 'KRChallenger' AS league, line_no,
           CASE WHEN teamid = 100 THEN 'Blue' WHEN teamid <> 100 THEN 'Red' END AS side,
           result AS won, picked.champion_idx, banned.champion_idx AS ban_idx,
           position, patch, played_at, player_id, tier, fetched_at
    FROM ladder_picks
    LEFT JOIN ladder_names picked ON picked.spelling = ladder_picks.champion
    LEFT JOIN ladder_names banned ON banned.spelling = ladder_picks.ban
    WHERE region IN ('kr', 'na', 'eu', 'europe') AND matchid <> ''
)"""

MATCH_COLUMNS = "league, result, blue_champions, red_champions, result_binary"


def validated_games_sql(picks_table: str, group_key: str) -> str:
    """Build SQL that aggregates `picks_table` by `group_key`, with a `reason` for invalid games."""
    return f"""
    SELECT {group_key}, min(league) AS league,
           max(won = (side = 'Blue'))::INT AS result_binary,
           CASE result_binary WHEN 1 THEN 'Blue' ELSE 'Red' END AS result,
           list(champion_idx ORDER BY line_no) FILTER (side = 'Blue') AS blue_champions,
           list(champion_idx ORDER BY line_no) FILTER (side = 'Red') AS red_champions,
           count(*) AS game_rows,
           count(*) FILTER (side = 'Blue') AS blue_rows,
           count(*) FILTER (side = 'Red') AS red_rows,
           count(*) - count(champion_idx) AS unknown_picks,
           CASE WHEN game_rows <> 10 THEN 'row_count'
                WHEN blue_rows <> 5 OR red_rows <> 5 THEN 'sides'
                WHEN count(DISTINCT league) > 1 THEN 'league'
                WHEN unknown_picks > 0 THEN 'champion'
                WHEN count(won) < 10 OR count(DISTINCT won = (side = 'Blue')) > 1 THEN 'winner'
           END AS reason
    FROM {picks_table} GROUP BY {group_key}"""


def utc_day(timestamp_expr: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


MATCHES = f"""{PICKS},
judged AS ({validated_games_sql("picks", "source, gameid")}),
matches AS (SELECT source, gameid, {MATCH_COLUMNS} FROM judged WHERE reason IS NULL)"""

GAME_PICKS = f"""{MATCHES},
game_picks AS (
    SELECT source, gameid, side,
           (row_number() OVER (PARTITION BY source, gameid, side ORDER BY line_no))::INT AS slot,
           champion_idx, won,
           CASE WHEN position IN ('top', 'jng', 'mid', 'bot', 'sup') THEN position END AS position,
           ban_idx, player_id,
           first_value({utc_day("played_at")}) OVER game AS played_day,
           first_value(patch) OVER game AS patch,
           first_value(tier) OVER game AS tier
    FROM picks SEMI JOIN matches USING (source, gameid)
    WINDOW game AS (PARTITION BY source, gameid ORDER BY line_no)
)"""

TEAMS = f"""{MATCHES},
teams AS (
    SELECT source, gameid, 'Blue' AS side, blue_champions AS team, red_champions AS opponents,
           result = 'Blue' AS won
    FROM matches
    UNION ALL
    SELECT source, gameid, 'Red', red_champions, blue_champions, result = 'Red' FROM matches
)"""

KEYED_MATCHES = f"""{MATCHES},
keyed AS (
    SELECT *,
           array_to_string(list_sort(blue_champions), '-') AS blue_text,
           array_to_string(list_sort(red_champions), '-') AS red_text,
           array_to_string(list_sort(blue_champions || red_champions), '-') AS matchup_id,
           least(blue_text, red_text) || '/' || greatest(blue_text, red_text) AS team_key
    FROM matches
)"""

TEAM_LISTS = f"""{PRO_ROWS},
team_lists AS (
    SELECT gameid, league, side, result,
           list(champion_idx ORDER BY line_no) AS champions, count(*) AS picks
    FROM pro_rows LEFT JOIN champions USING (champion)
    GROUP BY gameid, league, side, result
)"""

PRO_MATCHES_SQL = f"""WITH {MATCHES}
SELECT gameid, {MATCH_COLUMNS} FROM matches WHERE source = 'pro'"""

LADDER_MATCHES_SQL = f"""WITH {MATCHES}
SELECT source AS region, gameid, {MATCH_COLUMNS} FROM matches WHERE source <> 'pro'"""

ALL_MATCHES_SQL = f"WITH {MATCHES} SELECT * FROM matches"

GAME_PICKS_SQL = f"WITH {GAME_PICKS} SELECT * FROM game_picks"

TEAM_LISTS_SQL = f"WITH {TEAM_LISTS} SELECT * FROM team_lists"

TEAM_LIST_PARTS_SQL = f"""WITH {PRO_ROWS}
SELECT gameid, league, side, result, floor(line_no / 65536)::BIGINT * 65536 AS part,
       list(champion_idx ORDER BY line_no) AS champions
FROM pro_rows LEFT JOIN champions USING (champion) GROUP BY ALL"""

PAIRED_TEAMS_SQL = f"""WITH {MATCHES},
different AS (
    SELECT gameid, league, CASE WHEN side IN ('Blue', 'Red') THEN side END AS known_side,
           result = 1 AS won, position, champion, min(line_no) AS line_no
    FROM pro_rows WHERE gameid NOT IN (SELECT gameid FROM matches WHERE source = 'pro')
    GROUP BY ALL
),
full_teams AS (
    SELECT gameid, league, known_side AS side, won = (known_side = 'Blue') AS blue_won,
           list(champion_idx ORDER BY line_no) AS champions
    FROM different LEFT JOIN champions USING (champion)
    GROUP BY ALL HAVING count(*) = 5 AND count(champion_idx) = 5
)
SELECT gameid, {MATCH_COLUMNS}, false AS recovered, false AS shared_id
FROM matches WHERE source = 'pro'
UNION ALL
SELECT gameid, league, CASE WHEN blue_won THEN 'Blue' ELSE 'Red' END, blue.champions,
       red.champions, blue_won::INT, true,
       gameid IN (SELECT gameid FROM different GROUP BY gameid HAVING count(*) >= 20)
FROM full_teams blue JOIN full_teams red USING (gameid, league, blue_won)
WHERE blue.side = 'Blue' AND red.side = 'Red'"""

MATCHUP_KEYS_SQL = (
    f"WITH {KEYED_MATCHES} SELECT source, gameid, matchup_id, team_key FROM keyed"
)

MATCHUP_UNIQUENESS_SQL = f"""WITH {KEYED_MATCHES}
SELECT coalesce(source, 'all') AS source, count(*) AS games,
       count(DISTINCT matchup_id) AS matchups, count(DISTINCT team_key) AS team_matchups
FROM keyed GROUP BY ROLLUP (keyed.source)"""

REPEATED_MATCHUPS_SQL = f"""WITH {KEYED_MATCHES}
SELECT team_key, matchup_id, count(*) AS games, count(*) FILTER (result = 'Blue') AS blue_wins,
       count(*) FILTER (
           result = CASE WHEN starts_with(team_key, blue_text || '/') THEN 'Blue' ELSE 'Red' END
       ) AS first_team_wins
FROM keyed GROUP BY team_key, matchup_id HAVING games >= 2"""
