"""Check that approximate results are within their stated error bounds of the exact results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from draftlake.conventions import EXAMPLE_COLUMNS
from draftlake.jobs import estimates
from draftlake.jobs.matches_sql import ALL_MATCHES_SQL, LADDER_NAMES, TEAMS, utc_day
from draftlake.jobs.scoring_sql import SYNERGY
from draftlake.models.arrays import from_matrix
from draftlake.operators import sketches
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sorted_rows(sql, data_dir):
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def test_distinct_matchups(spark, data_dir):
    exact = query_sorted_rows(
        f"""WITH {TEAMS}
        SELECT coalesce(source, 'all'), count(*) // 2,
               count(DISTINCT list_sort(team || opponents)), count(DISTINCT list_sort(team))
        FROM teams GROUP BY ROLLUP (source)""",
        data_dir,
    )
    actual = collect_sorted_rows(estimates.approx_matchup_uniqueness(spark, data_dir))
    for row, expected in zip(actual, exact, strict=True):
        assert row[:2] == expected[:2] and row[2:] == pytest.approx(
            expected[2:], rel=0.01, abs=2
        )


def test_distinct_players(spark, data_dir):
    exact = query_sorted_rows(
        f"""WITH {LADDER_NAMES}
        SELECT champion_idx, period, count(*), count(DISTINCT player_id)
        FROM (SELECT *, unnest([strftime({utc_day("played_at")}, '%Y-%m'), 'all']) AS period
              FROM ladder_picks JOIN ladder_names ON spelling = champion)
        WHERE player_id IS NOT NULL AND played_at IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    actual = collect_sorted_rows(estimates.approx_champion_players(spark, data_dir))
    for row, expected in zip(actual, exact, strict=True):
        assert row[:3] == expected[:3] and row[3] == pytest.approx(
            expected[3], rel=0.05, abs=2
        )


def test_logit_percentiles(spark, data_dir):
    sql = f"WITH {SYNERGY} SELECT league, list(logit ORDER BY logit) FROM synergy GROUP BY league"
    logits = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    actual = collect_sorted_rows(estimates.approx_logit_quantiles(spark, data_dir))
    assert [row[1] for row in actual] == [1, 5, 25, 50, 75, 95, 99] * len(logits)
    for league, pct, num_examples, logit in actual:
        ranks = 1 + np.flatnonzero(
            np.isclose(logits[league], logit, rtol=0, atol=1e-12)
        )
        assert num_examples == len(logits[league])
        assert (
            np.abs(ranks - pct * num_examples / 100).min() <= 0.005 * num_examples + 1
        )


def check_trios(trios_df, teams):
    counts = Counter(
        trio for team in teams for trio in combinations(sorted(set(team)), 3)
    )
    reported = {row[:3]: row[3:] for row in collect_sorted_rows(trios_df)}
    assert {
        trio for trio, count in counts.items() if count >= 0.004 * len(teams)
    } <= set(reported)
    for trio, (estimate, total) in reported.items():
        assert total == len(teams) and counts[trio] >= 0.002 * total
        assert abs(estimate - counts[trio]) <= 0.002 * total
    return counts


def test_popular_trios(spark, data_dir):
    games = run_sql(ALL_MATCHES_SQL, data_dir).to_pydict()
    teams = games["blue_champions"] + games["red_champions"]
    check_trios(estimates.approx_popular_trios(spark, data_dir), teams)


def test_popular_trios_when_sketch_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SUMMARIES_PER_MERGE", 2)
    rng = np.random.default_rng(0)
    pool_sizes = rng.choice([1, 9, 400], (40_000, 1), p=[0.05, 0.08, 0.87])
    teams = rng.integers(0, pool_sizes, (40_000, 5))
    blue, red = map(from_matrix, np.vsplit(teams, 2))
    games = pa.table([blue, red, [1] * len(red)], names=EXAMPLE_COLUMNS)
    trios_df = sketches.find_frequent_trios(spark.createDataFrame(games).repartition(4))
    assert len(check_trios(trios_df, teams.tolist())) > 300_000
    assert not trios_df.isEmpty()
