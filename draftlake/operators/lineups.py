"""Count teams that contain a given set of champions and whose opponents contain another set.

A team that contains a query's allies also contains their rarest pair, so each query is compared
only with the teams for that pair. Pairs with the same lower member (the lead) share a routing key,
so a team is shuffled four times instead of ten. A lead is routed per pair only when that shuffles
fewer rows. Within a group, bitmaps match a query against 64 teams for its pair at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftright,
    when,
)

from draftlake.conventions import TEAM_SIZE
from draftlake.functions.teams import code_layout, decode_set
from draftlake.models.arrays import to_matrix
from draftlake.plans.joins import lookup_join
from draftlake.plans.workspace import materialize
from draftlake.session import get_shuffle_partitions

COUNTS = ("teams", "wins", "faced", "faced_wins")
# Routes with more teams are split into shards, and their queries are replicated to every shard.
TEAMS_PER_SHARE = 500_000
# Target average, kept low because several whole shards may hash to the same task.
TEAMS_PER_TASK = 500_000
# Number of 64-bit words in each champion's bitmap prefilter, which marks its queried partners.
SIEVE_WORDS = 8
# Bitmap words per chunk, small enough to fit in the CPU cache.
WORDS_PER_CHUNK = 32_768


def count_lineups(queries: DataFrame, teams: DataFrame, largest: int) -> DataFrame:
    """Compute `COUNTS` per distinct query (core, rivals). Queries with no match may be omitted.

    `teams` (game, won, team, opponents) is read twice. All four champion sets must be encoded
    with `encode_set`, using numbers up to `largest`.
    """
    pairs = _explode_partners(_explode_leads(teams, "team", largest), largest)
    # Each team has one first partner per lead, so `led` sums to the lead's team count.
    lead_count = count_if(col("partner") == get("partners", 0)).alias("led")
    pair_sizes = materialize(
        pairs.groupBy("pair").agg(count("*").alias("size"), lead_count)
    )
    candidate_pairs = _explode_partners(
        _explode_leads(queries, "core", largest), largest
    )
    keyed_queries = materialize(
        lookup_join(
            candidate_pairs, pair_sizes.drop("led"), ["pair"], spread_by="rivals"
        )
        .groupBy("core", "rivals")
        .agg(min_by("pair", "size").alias("pair"))
    )
    pair_routes = materialize(
        _assign_pair_routes(
            keyed_queries, pair_sizes, _compute_shard_size(pair_sizes), largest
        )
    )
    routes = materialize(pair_routes.select("route", "size", "shares").distinct())
    num_team_rows = routes.agg(F.sum("size")).first()[0] or 0
    parallelism = teams.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(num_team_rows / TEAMS_PER_TASK), parallelism)

    group_key = (col("share") * (largest + 1) ** 2 + col("route")).alias("group")
    replicated_queries = (
        lookup_join(keyed_queries, pair_routes, ["pair"], spread_by="rivals")
        .withColumn("share", expr("explode(sequence(0L, shares - 1))"))
        .select(group_key, "partner", "core", "rivals")
    )
    sharded_teams = _teams_by_pair(teams, pair_routes, routes, largest).select(
        group_key, "won", "team", "opponents"
    )
    left, right = (
        df.repartition(num_partitions, "group").groupBy("group")
        for df in (replicated_queries, sharded_teams)
    )
    schema = queries.withColumns(dict.fromkeys(COUNTS, lit(None).cast("bigint"))).schema
    return (
        left.cogroup(right)
        .applyInArrow(
            lambda query_group, team_group: _count_by_pair(
                query_group, team_group, largest
            ),
            schema,
        )
        .groupBy("core", "rivals")
        .agg(*[F.sum(name).alias(name) for name in COUNTS])
    )


def _explode_leads(df: DataFrame, code_col: str, largest: int) -> DataFrame:
    """Explode an encoded set into one row per `lead`, with the larger members as `partners`."""
    return (
        df.withColumn("members", decode_set(code_col, largest))
        .select("*", posexplode("members").alias("place", "lead"))
        .withColumn("partners", F.slice("members", col("place") + 2, TEAM_SIZE))
    )


def _explode_partners(leads: DataFrame, largest: int) -> DataFrame:
    """Explode each lead into one row per `partner` and add an integer `pair` key."""
    pair_key = col("lead") * (largest + 1) + col("partner")
    return leads.withColumn("partner", explode("partners")).withColumn("pair", pair_key)


def _routing_key() -> Column:
    """Return the pair key if `by_pair` is set, otherwise a key shared by all the lead's pairs."""
    return expr("if(by_pair, pair, pair - partner)")


def _compute_shard_size(pair_sizes: DataFrame) -> int:
    """Return `TEAMS_PER_SHARE`, or a smaller size if too few leads would leave partitions idle."""
    spark = pair_sizes.sparkSession
    num_team_rows = pair_sizes.agg(F.sum("led")).first()[0] or 1
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return min(math.ceil(num_team_rows / num_partitions), TEAMS_PER_SHARE)


def _assign_pair_routes(
    keyed_queries: DataFrame, pair_sizes: DataFrame, shard_size: int, largest: int
) -> DataFrame:
    """Assign each queried pair a `route`, with the route's `size` and shard count (`shares`).

    Using one route per lead reduces team replication but sends each query to more shards.
    """

    def num_shards(size: Column) -> Column:
        return ceil(size / shard_size)

    def shuffle_cost(size: Column, query_count: Column) -> Column:
        # Each query is sent to every shard, and each shard returns a partial count.
        return size + 2 * query_count * num_shards(size)

    def sum_over_lead(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("lead"))

    size, query_count = col("size"), col("count")
    lead_size = least(sum_over_lead("led"), sum_over_lead(when(query_count > 0, size)))
    by_pair = sum_over_lead(shuffle_cost(size, query_count)) < shuffle_cost(
        lead_size, sum_over_lead(query_count)
    )
    return (
        pair_sizes.join(keyed_queries.groupBy("pair").count(), "pair", "left")
        .selectExpr(
            "*", f"pair div {largest + 1} AS lead", f"pair % {largest + 1} AS partner"
        )
        .withColumns(
            {"by_pair": by_pair, "size": when(by_pair, size).otherwise(lead_size)}
        )
        .filter(query_count > 0)
        .withColumns({"route": _routing_key(), "shares": num_shards(size)})
        .drop("led", "count")
    )


def _teams_by_pair(
    teams: DataFrame, wanted: DataFrame, routes: DataFrame, largest: int
) -> DataFrame:
    """Emit each team once per `route` used by its `wanted` pairs, assigned to one shard (`share`).

    A bitmap prefilter drops other pairs before the join, which shuffles if there are many routes.
    """

    def locate_bit(partner: Column) -> tuple[Column, Column]:
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (partner % 64).cast("int")
        )
        return (shiftright(partner, 6) % SIEVE_WORDS).cast("int"), mask

    def passes_prefilter(partner: Column) -> Column:
        word_idx, mask = locate_bit(partner)
        return get("sieve", word_idx).bitwiseAND(mask) != 0

    word_idx, mask = locate_bit(col("partner"))
    bitmap = array(*[bit_or(when(word_idx == i, mask)) for i in range(SIEVE_WORDS)])
    prefilters = materialize(
        wanted.groupBy("lead", "by_pair").agg(bitmap.alias("sieve"))
    )
    leads = lookup_join(
        _explode_leads(teams, "team", largest), prefilters, ["lead"], spread_by="game"
    )
    partners = [get("partners", i) for i in range(TEAM_SIZE - 1)]
    first_candidate = coalesce(
        *[when(passes_prefilter(partner), partner) for partner in partners]
    )
    route_partners = when(col("by_pair"), col("partners")).otherwise(
        array(first_candidate)
    )
    routed_teams = (
        _explode_partners(leads.withColumn("partners", route_partners), largest)
        .filter(passes_prefilter(col("partner")))
        .withColumn("route", _routing_key())
    )
    shard_id = pmod("game", "shares")
    return lookup_join(routed_teams, routes, ["route"], spread_by="game").withColumn(
        "share", shard_id
    )


def _count_by_pair(queries: pa.Table, teams: pa.Table, largest: int) -> pa.Table:
    """Compute `COUNTS` for each of a lead's queries over the teams that contain its `partner`."""
    teams = teams.combine_chunks()
    partners = queries["partner"].to_numpy()
    # Downcast because integers of up to 16 bits are radix-sorted in linear time.
    members = (
        _decode_set_codes(teams["team"], largest)
        .astype(np.min_scalar_type(largest))
        .ravel()
    )
    end_offsets = np.cumsum(np.bincount(members, minlength=largest + 1))
    sorted_indices = np.argsort(members, kind="stable")
    results = []
    for partner in np.unique(partners):
        pair_teams = teams.take(
            sorted_indices[end_offsets[partner - 1] : end_offsets[partner]] // TEAM_SIZE
        )
        results.append(
            _count_group(queries.filter(partners == partner), pair_teams, largest)
        )
    return pa.concat_tables(results).combine_chunks()


def _count_group(queries: pa.Table, teams: pa.Table, largest: int) -> pa.Table:
    """Compute `COUNTS` for one pair's queries over the teams that contain the pair."""
    won = teams["won"].to_numpy()
    # Winners occupy the leading bitmap words and losers the rest, so one popcount covers both.
    num_win_words = math.ceil(won.sum() / 64)
    num_words = num_win_words + math.ceil((~won).sum() / 64)
    bit_positions = (
        np.where(won, np.cumsum(won), 64 * num_win_words + np.cumsum(~won)) - 1
    )
    side_bitmaps = [
        _build_bitmaps(
            _decode_set_codes(queries[query_col], largest),
            _decode_set_codes(teams[team_col], largest),
            bit_positions,
            num_words,
        )
        for query_col, team_col in (("core", "team"), ("rivals", "opponents"))
    ]
    counts = np.zeros((len(side_bitmaps), 2, len(queries)), np.int64)
    chunk_size = max(WORDS_PER_CHUNK // max(num_words, 1), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        match_mask = ~np.uint64(0)
        for (row_indices, bitmaps), (match_counts, win_counts) in zip(
            side_bitmaps, counts
        ):
            for champion_rows in filter(np.any, row_indices[chunk].T):
                match_mask &= bitmaps[champion_rows]
            popcounts = np.bitwise_count(match_mask)
            win_counts[chunk] = popcounts[:, :num_win_words].sum(
                axis=1, dtype=np.uint32
            )
            match_counts[chunk] = (
                popcounts[:, num_win_words:].sum(axis=1, dtype=np.uint32)
                + win_counts[chunk]
            )
    totals = dict(zip(COUNTS, np.vstack(counts)))
    return pa.table({"core": queries["core"], "rivals": queries["rivals"], **totals})


def _build_bitmaps(
    query_members: np.ndarray,
    team_members: np.ndarray,
    bit_positions: np.ndarray,
    num_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Index teams by queried champion, returning each query member's row index and the bitmaps.

    Row 0 represents an empty slot and matches every team.
    """
    champions = np.union1d(query_members, 0)
    row_indices = np.zeros(
        max(champions[-1], team_members.max(initial=0)) + 1, np.int64
    )
    row_indices[champions] = np.arange(len(champions))
    bitmaps = np.zeros((len(champions), num_words), np.uint64)
    word_idx = bit_positions >> 6
    mask = np.uint64(1) << (bit_positions & 63).astype(np.uint64)
    for members in team_members.T:
        np.add.at(
            bitmaps.reshape(-1), row_indices[members] * num_words + word_idx, mask
        )
    bitmaps[0] = ~np.uint64(0)
    return row_indices[query_members], bitmaps


def _decode_set_codes(codes: pa.ChunkedArray, largest: int) -> np.ndarray:
    """Decode each `encode_set` value into a zero-padded row of five members."""
    bits_per_member, members_per_word = code_layout(largest)
    words = (
        codes.to_numpy()[:, None] if members_per_word >= TEAM_SIZE else to_matrix(codes)
    )
    words = words.reshape(len(codes), math.ceil(TEAM_SIZE / members_per_word))
    word_idx, offset = np.divmod(np.arange(TEAM_SIZE), members_per_word)
    return (words[:, word_idx] >> bits_per_member * offset) & (2**bits_per_member - 1)
