"""Test reports on tables large enough to meet their minimum sample sizes."""

import pytest

from draftlake.jobs import advice, advice_sql, statistics, statistics_sql
from draftlake.sources.store import Store
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def published(spark, medium_dir):
    store = Store(spark)
    statistics.publish_statistics(spark, medium_dir, store.folder.path)
    return store


def test_published_reports_match_reference_sql(medium_dir, published):
    for name, reference_sql in statistics_sql.PUBLISHED_REPORTS.items():
        expected = run_sql(reference_sql, medium_dir)
        assert expected.num_rows > 0
        assert_same_rows(published.read(name), expected)


def test_reports_on_published_games_do_not_read_raw_picks(spark, medium_dir, published):
    form = statistics.rolling_champion_form(spark, "/not/read", published.folder.path)
    assert_same_rows(
        form, run_sql(statistics_sql.ROLLING_CHAMPION_FORM_SQL, medium_dir)
    )
    bans = statistics.effective_bans(spark, "/not/read", published.folder.path)
    assert_same_rows(bans, run_sql(statistics_sql.EFFECTIVE_BANS_SQL, medium_dir))


def test_suggestions_from_published_games_match_reference_sql(
    spark, medium_dir, published
):
    suggestions = advice.personal_pick_suggestions(
        spark, medium_dir, published.folder.path
    )
    assert_same_rows(
        suggestions, run_sql(advice_sql.PERSONAL_PICK_SUGGESTIONS_SQL, medium_dir)
    )


def test_safe_picks_are_ranked_by_their_worst_matchup(spark, medium_dir):
    expected = run_sql(statistics_sql.SAFE_FIRST_PICKS_SQL, medium_dir)
    assert expected.num_rows > 5
    assert_same_rows(statistics.safe_first_picks(spark, medium_dir), expected)
