"""DuckDB reference queries for the advice jobs."""

from draftlake.jobs.matches_sql import GAME_PICKS, TEAMS, utc_day
from draftlake.jobs.scoring_sql import DOT_PRODUCTS
from draftlake.jobs.statistics_sql import CHAMPION_POSITION_STATS_SQL, HEAD_TO_HEAD

_POSITIONS = "unnest(['bot', 'jng', 'mid', 'sup', 'top']) AS position"

_REQUESTS = """
requests AS (
    SELECT request_id, player_id, requested_at,
           [idx FOR idx IN known IF list_contains(r.allies, idx)] AS allies,
           [idx FOR idx IN known IF list_contains(r.enemies, idx)] AS enemies,
           [idx FOR idx IN known
            IF NOT coalesce(list_contains(list_concat(r.allies, r.enemies, r.bans), idx), false)]
               AS candidates
    FROM (
        SELECT DISTINCT *, (SELECT list(champion_idx) FROM champions) AS known FROM draft_requests
    ) r
)"""


def _place(order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY request_id ORDER BY {order_by}))::INT AS place"


def _synergy_gains_sql(teams_table: str) -> str:
    return f"""
    SELECT request_id, allies, candidates, b AS champion_idx,
           2 * list_sum(list(dot ORDER BY a)) AS gain
    FROM (SELECT *, unnest(allies) AS a FROM {teams_table} WHERE len(allies) < 5) JOIN dots USING (a)
    WHERE list_contains(candidates, b) GROUP BY request_id, allies, candidates, b"""


def _completion_step_sql(step: int) -> str:
    return f"""
after_{step} AS (
    SELECT request_id, {step} AS step, champion_idx, gain, allies || [champion_idx] AS allies,
           [idx FOR idx IN candidates IF idx <> champion_idx] AS candidates
    FROM ({_synergy_gains_sql(f"after_{step - 1}" if step > 1 else "requests")})
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY gain DESC, champion_idx) = 1
)"""


def _head_to_head_records_sql(members_col: str) -> str:
    return f"""
records AS (
    SELECT request_id, len(allies) AS team_size, champion_idx,
           coalesce(sum(meetings), 0)::BIGINT AS meetings, coalesce(sum(wins), 0)::BIGINT AS wins
    FROM (SELECT *, unnest(candidates) AS champion_idx
          FROM (SELECT *, unnest({members_col}) AS opponent_idx FROM requests))
    LEFT JOIN head_to_head USING (champion_idx, opponent_idx)
    GROUP BY 1, 2, 3
)"""


RECOMMEND_SYNERGY_PICKS_SQL = f"""WITH {_REQUESTS}, {DOT_PRODUCTS}
SELECT request_id, {_place("gain DESC, champion_idx")}, champion_idx, gain
FROM ({_synergy_gains_sql("requests")}) QUALIFY place <= 5"""

COMPLETE_TEAM_SQL = f"""WITH {_REQUESTS}, {DOT_PRODUCTS}, {",".join(map(_completion_step_sql, range(1, 5)))}
SELECT request_id, step, champion_idx, gain
FROM (FROM after_1 UNION ALL FROM after_2 UNION ALL FROM after_3 UNION ALL FROM after_4)"""

RECOMMEND_SWAPS_SQL = f"""WITH {_REQUESTS}, {DOT_PRODUCTS}
SELECT request_id, old.b AS replaced_idx, new.b AS champion_idx,
       round(2 * sum(new.dot - old.dot), 9) AS gain
FROM (SELECT *, unnest(allies) AS kept FROM requests WHERE len(allies) = 5)
JOIN dots old ON old.a = kept AND old.b <> kept AND list_contains(allies, old.b)
JOIN dots new ON new.a = kept AND list_contains(candidates, new.b)
GROUP BY 1, 2, 3 HAVING gain > 0
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY gain DESC, old.b, new.b) = 1"""

RECOMMEND_COUNTER_PICKS_SQL = f"""WITH {HEAD_TO_HEAD}, {_REQUESTS}, {_head_to_head_records_sql("enemies")}
SELECT request_id, {_place("score DESC, champion_idx")}, champion_idx, meetings, wins, score
FROM (SELECT *, (wins + 10) / (meetings + 20) AS score FROM records WHERE team_size < 5)
QUALIFY place <= 5"""

RECOMMEND_BANS_SQL = f"""WITH {HEAD_TO_HEAD}, {_REQUESTS}, {_head_to_head_records_sql("allies")}
SELECT request_id, {_place("threat DESC, champion_idx")}, champion_idx, meetings, threat
FROM (SELECT *, 2 * wins - meetings AS threat FROM records)
WHERE threat > 0 QUALIFY place <= 5"""

PERSONAL_PICK_SUGGESTIONS_SQL = f"""WITH {GAME_PICKS}, {_REQUESTS},
records AS (
    SELECT request_id, champion_idx, count(*) AS picks, count(*) FILTER (won) AS wins,
           (wins + 1) / (count(*) + 2) AS score
    FROM requests JOIN game_picks USING (player_id)
    WHERE len(allies) < 5 AND played_day < {utc_day("requested_at")}
      AND list_contains(candidates, champion_idx)
    GROUP BY request_id, champion_idx
)
SELECT request_id, {_place("score DESC, picks DESC, champion_idx")},
       champion_idx, picks, wins, score
FROM records QUALIFY place <= 3"""

REQUEST_FILTERED_STATS_SQL = f"""WITH {GAME_PICKS},
selected AS (
    SELECT request_id, champion_idx, count(*) AS picks, avg(won::INT) AS win_rate,
           (sum(count(*) FILTER (side = 'Blue' AND slot = 1))
               OVER (PARTITION BY request_id))::BIGINT AS games
    FROM (SELECT DISTINCT request_id, region, tier, from_day, to_day FROM draft_requests) r
    JOIN game_picks g
      ON (region IS NULL OR region = source) AND (r.tier IS NULL OR r.tier = g.tier)
     AND (from_day IS NULL OR from_day <= played_day) AND (to_day IS NULL OR played_day <= to_day)
    GROUP BY request_id, champion_idx
)
SELECT request_id, {_place("picks DESC, champion_idx")}, champion_idx, games, picks, win_rate
FROM selected QUALIFY place <= 5"""

LINEUP_HISTORY_SQL = f"""WITH {TEAMS}, {_REQUESTS},
found AS (
    SELECT request_id, won, list_has_all(opponents, enemies) AS met
    FROM requests JOIN (SELECT *, unnest(list_distinct(team)) AS member FROM teams)
      ON member = allies[1]
    WHERE list_has_all(team, allies)
)
SELECT request_id, count(won) AS teams, count(*) FILTER (won) AS wins,
       count(*) FILTER (met) AS faced, count(*) FILTER (met AND won) AS faced_wins
FROM requests LEFT JOIN found USING (request_id) WHERE len(allies) >= 2 GROUP BY request_id"""

FILL_OPEN_POSITIONS_SQL = f"""WITH RECURSIVE rates AS ({CHAMPION_POSITION_STATS_SQL}), {_REQUESTS},
assignments AS (
    SELECT request_id, list_sort(allies) AS team, []::VARCHAR[] AS taken, 1::HUGEINT AS odds
    FROM requests WHERE len(allies) BETWEEN 1 AND 4
    UNION ALL
    SELECT request_id, team, taken || [position], odds * (coalesce(picks, 0) + 1)
    FROM (SELECT *, team[len(taken) + 1] AS champion_idx, {_POSITIONS} FROM assignments)
    LEFT JOIN rates USING (champion_idx, position)
    WHERE len(taken) < len(team) AND NOT list_contains(taken, position)
),
seats AS (
    SELECT request_id, position, team[list_position(taken, position)] AS ally
    FROM (
        SELECT *, {_POSITIONS} FROM assignments WHERE len(taken) = len(team)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY odds DESC, taken) = 1
    )
),
offers AS (
    SELECT request_id, position, champion_idx, (wins + 10) / (picks + 20) AS score
    FROM (SELECT request_id, unnest(candidates) AS champion_idx FROM requests)
    JOIN rates USING (champion_idx) WHERE is_main
    QUALIFY row_number() OVER (
        PARTITION BY request_id, position ORDER BY score DESC, champion_idx
    ) = 1
)
SELECT request_id, position, ally IS NULL AS is_open, coalesce(ally, champion_idx) AS champion_idx,
       CASE WHEN ally IS NULL THEN score END AS score
FROM seats LEFT JOIN offers USING (request_id, position)"""

CHAMPIONS_TO_LEARN_SQL = f"""WITH {GAME_PICKS},
pools AS (
    SELECT player_id, champion_idx,
           count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS share,
           count(*) OVER (PARTITION BY champion_idx) AS players
    FROM game_picks WHERE player_id IS NOT NULL GROUP BY player_id, champion_idx
),
likeness AS (
    SELECT one.champion_idx, other.champion_idx AS candidate,
           count(*) / sqrt(one.players * other.players) AS similarity
    FROM pools one JOIN pools other USING (player_id)
    GROUP BY one.champion_idx, other.champion_idx, one.players, other.players
),
scores AS (
    SELECT player_id, candidate AS champion_idx, sum(share * similarity) AS score
    FROM pools JOIN likeness USING (champion_idx) GROUP BY player_id, candidate
)
SELECT player_id,
       (row_number() OVER (
           PARTITION BY player_id ORDER BY round(score, 9) DESC, champion_idx
       ))::INT AS place,
       champion_idx, score
FROM scores ANTI JOIN pools USING (player_id, champion_idx) QUALIFY place <= 3"""
