"""DuckDB SQL equivalents of the statistics jobs."""

from draftlake.jobs.matches_sql import GAME_PICKS, MATCHES, TEAMS

# `mentions` has one row per pick and one row per non-null ban.
_PICKS_AND_BANS = f"""{GAME_PICKS},
mentions AS (
    SELECT source || '/' || gameid AS game, source, tier, played_day, patch, champion_idx, won,
           true AS is_pick
    FROM game_picks
    UNION ALL
    SELECT source || '/' || gameid, source, tier, played_day, patch, ban_idx, NULL, false
    FROM game_picks WHERE ban_idx IS NOT NULL
)"""

_MATCHUPS = f"""{GAME_PICKS},
encounters AS (
    SELECT own.champion_idx, other.champion_idx AS opponent_idx, own.won,
           CASE WHEN own.position = other.position THEN own.position END AS position
    FROM game_picks own JOIN game_picks other USING (source, gameid)
    WHERE own.side <> other.side AND own.champion_idx <> other.champion_idx
)"""

HEAD_TO_HEAD = f"""{_MATCHUPS},
head_to_head AS (
    SELECT champion_idx, opponent_idx, count(*) AS meetings, count(*) FILTER (won) AS wins,
           wins / meetings AS win_rate
    FROM encounters GROUP BY champion_idx, opponent_idx
)"""

CHAMPION_STATS_SQL = f"""WITH {_PICKS_AND_BANS}
SELECT champion_idx, champion, count(*) FILTER (is_pick) AS picks, count(*) FILTER (won) AS wins,
       count(DISTINCT game) FILTER (is_pick) AS games_picked,
       count(DISTINCT game) FILTER (NOT is_pick) AS games_banned,
       avg(won::INT) AS win_rate,
       games_picked / (SELECT nullif(count(*), 0) FROM matches) AS pick_rate,
       games_banned / (SELECT nullif(count(*), 0) FROM matches) AS ban_rate
FROM champions LEFT JOIN mentions USING (champion_idx) GROUP BY champion_idx, champion"""

CHAMPION_POSITION_STATS_SQL = f"""WITH {GAME_PICKS}
SELECT champion_idx, position, count(*) AS picks, count(*) FILTER (won) AS wins,
       avg(won::INT) AS win_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY champion_idx) AS position_share,
       row_number() OVER (PARTITION BY champion_idx ORDER BY count(*) DESC, position) = 1 AS is_main
FROM game_picks WHERE position IS NOT NULL GROUP BY champion_idx, position"""

SIDE_WIN_RATES_SQL = f"""WITH {MATCHES}
SELECT source, league, count(*) AS games, count(*) FILTER (result_binary = 1) AS blue_wins,
       blue_wins / games AS blue_win_rate,
       sqrt(blue_win_rate * (1 - blue_win_rate) / games) AS std_error,
       100 * greatest(blue_win_rate, 1 - blue_win_rate) AS majority_accuracy
FROM matches GROUP BY source, league"""

CHAMPION_STATS_BY_FILTER_SQL = f"""WITH {_PICKS_AND_BANS},
sliced AS (
    SELECT game, champion_idx, won, is_pick,
           {{
               open_filters: bits::INT,
               source: CASE WHEN bits & 4 = 0 THEN source END,
               tier: CASE WHEN bits & 2 = 0 THEN tier END,
               played_month: CASE WHEN bits & 1 = 0 THEN date_trunc('month', played_day)::DATE END
           }} AS slice
    FROM (SELECT *, unnest(range(8)) AS bits FROM mentions)
),
sizes AS (SELECT slice, count(DISTINCT game) AS games FROM sliced GROUP BY slice)
SELECT unnest(sliced.slice), champion_idx, games,
       count(*) FILTER (is_pick) AS picks, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate,
       count(DISTINCT game) FILTER (is_pick) / games AS pick_rate,
       count(DISTINCT game) FILTER (NOT is_pick) / games AS ban_rate
FROM sliced JOIN sizes ON sliced.slice IS NOT DISTINCT FROM sizes.slice
GROUP BY sliced.slice, champion_idx, games"""

PATCH_TIER_LIST_SQL = f"""WITH {GAME_PICKS},
scored AS (
    SELECT patch, position, champion_idx, count(*) AS n, count(*) FILTER (won) AS wins,
           1.96::DOUBLE AS z,
           (wins + z * z / 2 - z * sqrt(wins * (n - wins) / n + z * z / 4)) / (n + z * z) AS score
    FROM game_picks WHERE patch IS NOT NULL AND position IS NOT NULL
    GROUP BY patch, position, champion_idx HAVING wins > 0
)
SELECT patch, position,
       (row_number() OVER (PARTITION BY patch, position ORDER BY score DESC, champion_idx))::INT
           AS place,
       champion_idx, n AS picks, wins, score
FROM scored QUALIFY place <= 10"""

META_DIVERSITY_SQL = f"""WITH {GAME_PICKS},
shares AS (
    SELECT source, patch, count(*) / sum(count(*)) OVER (PARTITION BY source, patch) AS share
    FROM game_picks GROUP BY source, patch, champion_idx
),
spread AS (
    SELECT source, patch, count(*) AS champions_used,
           exp(-sum(share * ln(share))) AS effective_champions,
           list_sum(list(share ORDER BY share DESC)[:10]) AS top_ten_share
    FROM shares GROUP BY source, patch
),
fielded AS (
    SELECT source, patch, count(DISTINCT gameid) AS games, count(DISTINCT lineup) AS lineups
    FROM (
        SELECT source, patch, gameid, list(champion_idx ORDER BY champion_idx) AS lineup
        FROM game_picks GROUP BY source, patch, gameid, side
    )
    GROUP BY source, patch
)
SELECT s.source, s.patch, games, champions_used, effective_champions, top_ten_share, lineups
FROM spread s JOIN fielded f ON s.source = f.source AND s.patch IS NOT DISTINCT FROM f.patch"""

PRO_VS_LADDER_META_SQL = f"""WITH {_PICKS_AND_BANS}
SELECT *, pro_presence / nullif(ladder_presence, 0) AS presence_ratio
FROM (
    SELECT champion_idx,
           count(won) FILTER (source = 'pro') AS pro_count,
           count(won) FILTER (source <> 'pro') AS ladder_count,
           avg(won::INT) FILTER (source = 'pro') AS pro_win_rate,
           avg(won::INT) FILTER (source <> 'pro') AS ladder_win_rate,
           count(DISTINCT game) FILTER (source = 'pro')
               / (SELECT nullif(count(*), 0) FROM matches WHERE source = 'pro') AS pro_presence,
           count(DISTINCT game) FILTER (source <> 'pro')
               / (SELECT nullif(count(*), 0) FROM matches WHERE source <> 'pro') AS ladder_presence
    FROM champions LEFT JOIN mentions USING (champion_idx) GROUP BY champion_idx
)"""

WEEKLY_CHAMPION_TRENDS_SQL = f"""WITH {_PICKS_AND_BANS},
dated AS (
    SELECT *, date_trunc('week', played_day)::DATE AS week_start
    FROM mentions WHERE is_pick AND played_day IS NOT NULL
),
weeks AS (SELECT week_start, count(DISTINCT game) AS games FROM dated GROUP BY week_start),
weekly AS (
    SELECT champion_idx, week_start, count(*) AS picks, count(DISTINCT game) / games AS pick_rate,
           avg(won::INT) AS win_rate
    FROM dated JOIN weeks USING (week_start) GROUP BY champion_idx, week_start, games
)
SELECT weekly.*,
       CASE WHEN weekly.week_start - 7 IN (SELECT week_start FROM weeks)
            THEN coalesce(earlier.pick_rate, 0) END AS prior_pick_rate,
       earlier.win_rate AS prior_win_rate
FROM weekly LEFT JOIN weekly earlier
  ON earlier.champion_idx = weekly.champion_idx AND earlier.week_start = weekly.week_start - 7"""

ROLLING_CHAMPION_FORM_SQL = f"""WITH {GAME_PICKS}
SELECT DISTINCT source, champion_idx, played_day,
       count(*) OVER own AS picks_28d, count(*) FILTER (won) OVER own AS wins_28d,
       wins_28d / picks_28d AS win_rate_28d, picks_28d / count(*) OVER everyone AS pick_share_28d
FROM (SELECT *, played_day - DATE '1970-01-01' AS day_no FROM game_picks)
WHERE played_day IS NOT NULL
WINDOW own AS (PARTITION BY source, champion_idx ORDER BY day_no RANGE 27 PRECEDING),
       everyone AS (PARTITION BY source ORDER BY day_no RANGE 27 PRECEDING)"""

PATCH_MOVERS_SQL = f"""WITH {_PICKS_AND_BANS},
patches AS (
    SELECT patch, count(DISTINCT game) AS games,
           lag(patch) OVER (
               ORDER BY split_part(patch, '.', 1)::INT, split_part(patch, '.', 2)::INT, patch
           ) AS prior_patch
    FROM mentions WHERE regexp_full_match(patch, '[0-9]{{1,9}}[.][0-9]{{1,9}}') GROUP BY patch
),
rates AS (
    SELECT patch, prior_patch, champion_idx,
           count(DISTINCT game) FILTER (is_pick) / games AS pick_rate
    FROM (SELECT * FROM patches, champions) LEFT JOIN mentions USING (patch, champion_idx)
    GROUP BY patch, prior_patch, champion_idx, games
),
moves AS (
    SELECT rates.*, earlier.pick_rate AS prior_pick_rate,
           round(rates.pick_rate - earlier.pick_rate, 9) AS change
    FROM rates JOIN rates earlier
      ON earlier.patch = rates.prior_patch AND earlier.champion_idx = rates.champion_idx
)
SELECT patch, CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction,
       (row_number() OVER (PARTITION BY patch, direction ORDER BY -abs(change), champion_idx))::INT
           AS place,
       prior_patch, champion_idx, pick_rate, prior_pick_rate
FROM moves WHERE change <> 0 QUALIFY place <= 5"""

CHAMPION_MATCHUPS_SQL = f"WITH {HEAD_TO_HEAD} SELECT * FROM head_to_head"

COUNTER_PICKS_SQL = f"""WITH {_MATCHUPS},
counters AS (
    SELECT position, champion_idx, opponent_idx AS counter_idx, count(*) AS meetings,
           count(*) FILTER (NOT won) AS counter_wins, counter_wins / meetings AS win_rate
    FROM encounters WHERE position IS NOT NULL
    GROUP BY position, champion_idx, opponent_idx HAVING meetings >= 20 AND win_rate > 0.5
)
SELECT position, champion_idx,
       (row_number() OVER (
           PARTITION BY position, champion_idx ORDER BY win_rate DESC, meetings DESC, counter_idx
       ))::INT AS place,
       counter_idx, meetings, counter_wins, win_rate
FROM counters QUALIFY place <= 5"""

EFFECTIVE_BANS_SQL = f"""WITH {GAME_PICKS},
totals AS (
    SELECT champion_idx, count(*) AS all_picks, count(*) FILTER (won) AS all_wins
    FROM game_picks GROUP BY champion_idx
),
compared AS (
    SELECT champion_idx, bans.ban_idx, count(*) AS picks_with,
           all_picks - picks_with AS picks_without,
           count(*) FILTER (won) / picks_with AS rate_with,
           (all_wins - count(*) FILTER (won)) / nullif(picks_without, 0) AS rate_without,
           round(rate_with - rate_without, 9) AS gain
    FROM game_picks
    JOIN (SELECT DISTINCT source, gameid, ban_idx FROM game_picks) bans USING (source, gameid)
    JOIN totals USING (champion_idx)
    WHERE bans.ban_idx <> champion_idx
    GROUP BY champion_idx, bans.ban_idx, all_picks, all_wins
)
SELECT champion_idx,
       (row_number() OVER (PARTITION BY champion_idx ORDER BY gain DESC, ban_idx))::INT AS place,
       ban_idx, picks_with, picks_without, rate_with, rate_without
FROM compared WHERE gain > 0 AND picks_with >= 20 AND picks_without >= 20 QUALIFY place <= 3"""

CHAMPION_PAIR_SYNERGY_SQL = f"""WITH {TEAMS},
members AS (
    SELECT *, avg(won::INT) OVER (PARTITION BY champion_idx) AS own_rate
    FROM (SELECT DISTINCT source, gameid, side, won, unnest(team) AS champion_idx FROM teams)
)
SELECT a.champion_idx AS champion_a, b.champion_idx AS champion_b, count(*) AS teams,
       count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate,
       any_value(a.own_rate + b.own_rate) / 2 AS expected_rate,
       win_rate / nullif(expected_rate, 0) AS lift
FROM members a JOIN members b USING (source, gameid, side, won)
WHERE a.champion_idx < b.champion_idx GROUP BY 1, 2"""

CORES = f"""{TEAMS},
cores AS (
    SELECT [members[i + 1] FOR i IN range(5) IF (bits >> i) & 1 = 1] AS members, won
    FROM (SELECT list_sort(list_distinct(team)) AS members, won, unnest(range(32)) AS bits
          FROM teams)
    WHERE bits < (1 << len(members))
)"""

FREQUENT_TEAM_CORES_SQL = f"""WITH {CORES}
SELECT array_to_string(members, '-') AS core, len(members)::INT AS core_size, count(*) AS teams,
       count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate
FROM cores WHERE len(members) >= 2 GROUP BY members
HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT count(*) FROM teams)"""

CLUB_SIGNATURE_PICKS_SQL = f"""WITH {MATCHES},
by_club AS (
    SELECT teamname, champion_idx, count(*) AS picks, avg((result = 1)::INT) AS win_rate,
           round(count(*) - sum(count(*)) OVER (PARTITION BY champion_idx) / sum(count(*)) OVER ()
                          * sum(count(*)) OVER (PARTITION BY teamname), 6) AS excess_picks
    FROM pro_rows JOIN champions USING (champion)
    WHERE teamname <> '' AND gameid IN (SELECT gameid FROM matches WHERE source = 'pro')
    GROUP BY teamname, champion_idx
)
SELECT teamname,
       (row_number() OVER (PARTITION BY teamname ORDER BY excess_picks DESC, champion_idx))::INT
           AS place,
       champion_idx, picks, excess_picks, win_rate
FROM by_club WHERE excess_picks > 0 QUALIFY place <= 3"""

SAFE_FIRST_PICKS_SQL = f"""WITH {_MATCHUPS},
regulars AS (
    SELECT position, champion_idx, opponent_idx, count(*) FILTER (won) / count(*) AS win_rate
    FROM encounters WHERE position IS NOT NULL
    GROUP BY position, champion_idx, opponent_idx HAVING count(*) >= 20
),
tested AS (
    SELECT position, champion_idx, count(*) AS opponents,
           first(opponent_idx ORDER BY win_rate, opponent_idx) AS worst_opponent_idx,
           min(win_rate) AS worst_win_rate
    FROM regulars GROUP BY position, champion_idx HAVING opponents >= 3
)
SELECT position,
       (row_number() OVER (
           PARTITION BY position ORDER BY worst_win_rate DESC, champion_idx
       ))::INT AS place,
       * EXCLUDE (position)
FROM tested QUALIFY place <= 5"""

CHAMPION_MASTERY_SQL = f"""WITH {GAME_PICKS},
practised AS (
    SELECT champion_idx, won, (
        SELECT count(*) FROM game_picks past
        WHERE past.player_id = pick.player_id AND past.champion_idx = pick.champion_idx
          AND past.played_day < pick.played_day
    ) AS earlier
    FROM game_picks pick WHERE player_id IS NOT NULL AND played_day IS NOT NULL
)
SELECT champion_idx,
       CASE WHEN earlier >= 100 THEN 100 WHEN earlier >= 20 THEN 20 WHEN earlier >= 5 THEN 5
            WHEN earlier >= 1 THEN 1 ELSE 0 END AS experience,
       count(*) AS picks, count(*) FILTER (won) AS wins, wins / picks AS win_rate
FROM practised GROUP BY champion_idx, experience"""

PUBLISHED_REPORTS = {
    "champion_stats_by_filter": CHAMPION_STATS_BY_FILTER_SQL,
    "champion_position_stats": CHAMPION_POSITION_STATS_SQL,
    "patch_tier_list": PATCH_TIER_LIST_SQL,
    "weekly_champion_trends": WEEKLY_CHAMPION_TRENDS_SQL,
    "champion_matchups": CHAMPION_MATCHUPS_SQL,
    "counter_picks": COUNTER_PICKS_SQL,
    "effective_bans": EFFECTIVE_BANS_SQL,
    "champion_pair_synergy": CHAMPION_PAIR_SYNERGY_SQL,
}

PUBLISH_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in PUBLISHED_REPORTS.items()
)
