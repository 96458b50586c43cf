"""Historical statistics for the games that match each request's player, filters or lineup.

Requests and games are both unbounded, so they are never joined directly. Games are aggregated to
running totals or counts per distinct query, and each request looks up its result by key, using a
skew-resistant join that distributes the requests for a hot key across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from draftlake.conventions import GAME_SIZE, TEAM_SIZE
from draftlake.functions.dates import utc_day
from draftlake.functions.teams import as_set, encode_set
from draftlake.models.champion_index import ChampionIndex
from draftlake.operators.advice import build_draft_states
from draftlake.operators.champion_stats import aggregate_pick_counts, win_rate
from draftlake.operators.games import explode_teams
from draftlake.operators.lineups import COUNTS, count_lineups
from draftlake.operators.players import aggregate_daily_player_stats
from draftlake.plans.joins import lookup_join
from draftlake.plans.workspace import materialize

# Sentinel day numbers outside the valid date range. Undated games sort after every date, so they
# are included only when a period is unbounded at both ends.
BEFORE_ALL_DATES = -(2**32)
AFTER_ALL_DATES = 2**32
UNDATED = AFTER_ALL_DATES


def recommend_personal_picks(
    requests: DataFrame, games: DataFrame, index: ChampionIndex, top_n: int = 3
) -> DataFrame:
    """Recommend the available champions each player performed best with before the request date."""
    states = materialize(
        build_draft_states(requests, index, "player_id", "requested_at")
        .filter(size("allies") < TEAM_SIZE)
        .select(
            "request_id", "player_id", utc_day("requested_at").alias("day"), "taken"
        )
        .dropna()
    )
    lookup_keys = states.select("player_id", "day").distinct()
    prior_totals = _compute_prior_totals(
        lookup_keys, aggregate_daily_player_stats(games), "player_id"
    ).filter(col("picks") > 0)
    score = (col("wins") + 1) / (col("picks") + 2)
    entry = struct(
        score.alias("score"), "picks", -col("champion_idx"), "champion_idx", "wins"
    )
    rankings = materialize(
        prior_totals.groupBy("player_id", "day").agg(
            sort_array(collect_list(entry), asc=False).alias("ranking")
        )
    )
    # This slice contains the top N available champions even if all taken ones rank above them.
    candidates = F.slice("ranking", 1, size("taken") + top_n)
    available = F.filter(
        candidates, lambda x: ~array_contains("taken", x["champion_idx"])
    )
    return (
        lookup_join(states, rankings, ["player_id", "day"], spread_by="request_id")
        .select("request_id", posexplode(F.slice(available, 1, top_n)))
        .withColumn("place", col("pos") + 1)
        .select(
            "request_id",
            "place",
            "col.champion_idx",
            "col.picks",
            "col.wins",
            "col.score",
        )
    )


def find_most_played_by_filter(
    requests: DataFrame, games: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most picked champions for each request's region, tier and period.

    Counts for a period of any length are computed as the difference of two running totals.
    """
    from_day, to_day = [unix_date(day).cast("bigint") for day in ("from_day", "to_day")]
    default_stop = when(from_day.isNull(), UNDATED + 1).otherwise(AFTER_ALL_DATES)
    request_periods = materialize(
        requests.select(
            "request_id",
            _scope_key(col("region"), col("tier")).alias("scope"),
            coalesce(from_day, lit(BEFORE_ALL_DATES)).alias("start"),
            coalesce(to_day + 1, default_stop).alias("stop"),
        )
        .filter(col("start") < col("stop"))
        .distinct()
    )
    period_cols = ["scope", "start", "stop"]
    boundaries = request_periods.select(
        "scope", explode(array("start", "stop")).alias("day")
    ).distinct()
    # Every day in a scope has the same champions, so the sorted arrays align by index.
    champion_totals = sort_array(collect_list(struct("champion_idx", "picks", "wins")))
    totals = materialize(
        _compute_prior_totals(boundaries, _aggregate_daily_by_scope(games), "scope")
        .groupBy("scope", "day")
        .agg(champion_totals.alias("totals"))
    )
    ranking_sql = """sort_array(zip_with(later, earlier, (a, b) -> struct(
        a.picks - b.picks AS picks, -a.champion_idx AS tie_break,
        a.champion_idx AS champion_idx, a.wins - b.wins AS wins)), false)"""
    rankings = materialize(
        request_periods.select(*period_cols)
        .distinct()
        .join(totals.toDF("scope", "start", "earlier"), ["scope", "start"])
        .join(totals.toDF("scope", "stop", "later"), ["scope", "stop"])
        .withColumn("ranking", expr(ranking_sql))
        .selectExpr(
            *period_cols,
            f"aggregate(ranking.picks, 0L, (sum, picks) -> sum + picks) div {GAME_SIZE} AS games",
            f"filter(slice(ranking, 1, {top_n:d}), one -> one.picks > 0) AS leaders",
        )
    )
    return (
        lookup_join(request_periods, rankings, period_cols, spread_by="request_id")
        .select("request_id", "games", posexplode("leaders"))
        .select("request_id", "games", (col("pos") + 1).alias("place"), "col.*")
        .select("request_id", "place", "champion_idx", "games", "picks", win_rate())
    )


def compute_lineup_stats(
    requests: DataFrame, games: DataFrame, index: ChampionIndex
) -> DataFrame:
    """Count teams and wins with all of a request's allies, overall and against all its enemies.

    Each distinct query is evaluated once by `count_lineups`.
    """

    def index_request_champions(name: str) -> Column:
        return expr(f"transform({name}, idx -> {index.number_sql('idx')})")

    def index_team_champions(name: str) -> Column:
        slots = [index.number_sql(f"{name}[{slot}]") for slot in range(TEAM_SIZE)]
        return as_set(expr(f"array({', '.join(slots)})")).alias(name)

    states = materialize(
        build_draft_states(requests, index)
        .filter(size("allies") >= 2)
        .withColumns(
            {name: index_request_champions(name) for name in ("allies", "enemies")}
        )
        .withColumn("core", encode_set("allies", largest=len(index)))
        .withColumn("rivals", encode_set("enemies", largest=len(index)))
        # An enemy list larger than a team can't match, but the allies' overall counts still apply.
        .withColumn("can_face", isnotnull("rivals"))
        .withColumn(
            "rivals", coalesce("rivals", encode_set("array()", largest=len(index)))
        )
        .drop("allies", "enemies", "taken")
    )
    teams = materialize(
        explode_teams(games, "gameid")
        .select(
            xxhash64("gameid").alias("game"),
            "won",
            index_team_champions("team"),
            index_team_champions("opponents"),
        )
        .withColumns(
            {
                name: encode_set(name, largest=len(index))
                for name in ("team", "opponents")
            }
        )
    )
    queries = states.select("core", "rivals").dropna()
    lineup_counts = materialize(count_lineups(queries, teams, len(index)))
    head_to_head_cols = [
        when(col("can_face"), col(name)).alias(name) for name in COUNTS[2:]
    ]
    return (
        lookup_join(
            states,
            lineup_counts,
            ["core", "rivals"],
            spread_by="request_id",
            how="left",
        )
        .select("request_id", *COUNTS[:2], *head_to_head_cols)
        .fillna(0)
    )


def _compute_prior_totals(
    lookup_keys: DataFrame, daily_stats: DataFrame, key_col: str
) -> DataFrame:
    """Sum each champion's picks and wins on earlier days, per `key_col` and day in `lookup_keys`.

    Probe rows are unioned with `daily_stats` and take their values from a running total. Both
    inputs have daily grain, so even a hot key's window is bounded by the number of days.
    """
    daily_stats = materialize(daily_stats.join(lookup_keys, key_col, "left_semi"))
    probes = lookup_keys.join(
        daily_stats.select(key_col, "champion_idx").distinct(), key_col
    )
    probes_first_window = Window.partitionBy(key_col, "champion_idx").orderBy(
        "day", "is_result"
    )
    running_window = probes_first_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily_stats.unionByName(probes, allowMissingColumns=True)
        .withColumn("is_result", col("picks").isNotNull())
        .withColumns(
            {
                name: F.sum(zeroifnull(name)).over(running_window)
                for name in ("picks", "wins")
            }
        )
        .filter(~col("is_result"))
        .drop("is_result")
    )


def _scope_key(source: Column, tier: Column) -> Column:
    """Build a composite key from source and tier, where null is a wildcard."""
    return to_json(array(source, tier))


def _aggregate_daily_by_scope(games: DataFrame) -> DataFrame:
    """Aggregate picks and wins by day number and champion for every matching scope."""
    day = coalesce(unix_date("played_day"), lit(UNDATED))
    counts = aggregate_pick_counts(
        games.withColumn("day", day), "source", "tier", "day"
    )
    for name in ("source", "tier"):
        counts = counts.withColumn(
            name, expr(f"explode(array_distinct(array({name}, NULL)))")
        )
    return (
        counts.groupBy("source", "tier", "day", "champion_idx")
        .agg(F.sum("picks").alias("picks"), F.sum("wins").alias("wins"))
        .withColumn("scope", _scope_key(col("source"), col("tier")))
        .drop("source", "tier")
    )
