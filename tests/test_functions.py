from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, expr, lit

from draftlake.functions import dates, scores, teams


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_keys_sort_champions_numerically_and_teams_lexicographically(spark):
    blue = lit([6, 2, 4, 3, 5])
    red = lit([14, 10, 12, 11, 13])
    for first, second in ((blue, red), (red, blue)):
        assert evaluate(
            spark, teams.matchup_id(first, second), teams.team_key(first, second)
        ) == (
            "2-3-4-5-6-10-11-12-13-14",
            "10-11-12-13-14/2-3-4-5-6",
        )


def test_side_name_preserves_null(spark):
    sides = [
        teams.side_name(lit(value).cast("boolean")) for value in (True, False, None)
    ]
    assert evaluate(spark, *sides) == ("Blue", "Red", None)


def test_all_subsets_are_enumerated_with_unique_encodings(spark):
    sets = [[1, 2, 64, 4094, 4095][:size] for size in range(6)]
    rows = (
        spark.createDataFrame([(members,) for members in sets], "members array<int>")
        .withColumn("places", explode(teams.subset_indices("members", range(6))))
        .withColumn("chosen", expr("transform(places, at -> members[at])"))
        .select(
            "members",
            "chosen",
            teams.encode_set("members", "places"),
            teams.encode_set("chosen"),
        )
        .collect()
    )
    expected = [
        (s, list(subset))
        for s in sets
        for k in range(6)
        for subset in combinations(s, k)
    ]
    assert sorted((row[0], row[1]) for row in rows) == sorted(expected)
    assert all(row[2] == row[3] for row in rows)
    assert len({row[2] for row in rows}) == 32


@pytest.mark.parametrize(
    ("logit", "label", "expected"),
    [
        (0.0, 1, (0.5, 0, 0.693147)),
        (-9.0, 1, (0.000123, 0, 9.000123)),
        (800.0, 0, (1.0, 1, 800.0)),
        (-800.0, 0, (0.0, 0, 0.0)),
    ],
)
def test_predictions_are_numerically_stable_and_ties_predict_red(
    spark, logit, label, expected
):
    logit_col = lit(logit)
    loss = scores.log_loss(logit_col, lit(label))
    actual = evaluate(
        spark,
        scores.win_probability(logit_col),
        scores.predicted_label(logit_col),
        loss,
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("instant", "day", "monday"),
    [
        ("2025-03-02T23:59:59.999999Z", date(2025, 3, 2), date(2025, 2, 24)),
        ("2025-03-03T00:00:00Z", date(2025, 3, 3), date(2025, 3, 3)),
        ("1969-12-31T23:59:59.999999Z", date(1969, 12, 31), date(1969, 12, 29)),
    ],
)
def test_day_and_week_boundaries_use_utc(spark, instant, day, monday):
    utc_day = dates.utc_day(lit(instant).cast("timestamp"))
    assert evaluate(spark, utc_day, dates.week_start(utc_day)) == (day, monday)
