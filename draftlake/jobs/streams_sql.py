"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from draftlake.jobs.advice_sql import RECOMMEND_SYNERGY_PICKS_SQL
from draftlake.jobs.imports_sql import DELIVERED_MATCHES
from draftlake.jobs.matches_sql import (
    GAME_PICKS,
    LADDER_MATCHES_SQL,
    LADDER_NAMES,
    utc_day,
)
from draftlake.jobs.scoring_sql import DOT_PRODUCTS, PREDICTION, team_scores_sql

STREAM_LADDER_MATCHES_SQL = LADDER_MATCHES_SQL

STREAM_PICK_SUGGESTIONS_SQL = RECOMMEND_SYNERGY_PICKS_SQL

STREAM_FILES_TO_MATCHES_SQL = (
    f"WITH {DELIVERED_MATCHES} SELECT * FROM delivered_matches"
)

STREAM_DAILY_CHAMPION_STATS_SQL = f"""WITH {LADDER_NAMES}
SELECT region, {utc_day("played_at")} AS played_day, champion_idx, count(*) AS picks,
       count(*) FILTER (result) AS wins, wins / picks AS win_rate
FROM (
    SELECT DISTINCT region, matchid, teamid, champion_idx, result, played_at
    FROM ladder_picks JOIN ladder_names ON spelling = champion
)
WHERE region IN ('kr', 'na', 'eu', 'europe') AND matchid <> ''
  AND teamid IS NOT NULL AND result IS NOT NULL AND played_at IS NOT NULL
GROUP BY 1, 2, 3"""

STREAM_FEED_HEALTH_SQL = f"""WITH {LADDER_NAMES}
SELECT region, {utc_day("fetched_at")} AS fetch_day, count(*) AS rows_in,
       count(*) FILTER (matchid IS NULL OR teamid IS NULL OR champion IS NULL OR result IS NULL)
           AS incomplete_rows,
       count(champion) - count(spelling) AS unknown_rows,
       count(*) FILTER (epoch_us(fetched_at) - epoch_us(played_at) > 86400000000) AS late_rows,
       max(played_at) AS newest_played
FROM ladder_picks LEFT JOIN ladder_names ON spelling = champion GROUP BY 1, 2"""

STREAM_MODEL_MONITOR_SQL = f"""WITH {GAME_PICKS}, {DOT_PRODUCTS},
scored AS (
    SELECT source, played_day, result_binary, {PREDICTION}
    FROM (
        SELECT *, blue_score - red_score AS logit
        FROM matches JOIN ({team_scores_sql("matches", "source, gameid")}) USING (source, gameid)
    )
    JOIN (SELECT DISTINCT source, gameid, played_day FROM game_picks) USING (source, gameid)
)
SELECT source AS region, date_trunc('week', played_day)::DATE AS week_start, count(*) AS games,
       count(*) FILTER (predicted = result_binary) AS correct, 100 * correct / games AS accuracy,
       avg(loss) AS mean_loss
FROM scored WHERE source <> 'pro' GROUP BY 1, 2"""
