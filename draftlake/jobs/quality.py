"""Jobs that report data quality issues and maintain the champion vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from draftlake.conventions import GAME_KEY, MATCH_COLUMNS
from draftlake.jobs.inputs import Inputs
from draftlake.operators import quality, vocabulary
from draftlake.operators.examples import build_validation_report
from draftlake.operators.games import find_invalid_games
from draftlake.operators.matchups import find_cross_source_duplicates
from draftlake.operators.picks import standardize_pro_picks
from draftlake.operators.repairs import repair_games
from draftlake.plans.workspace import materialize
from draftlake.sources.store import Store


def rejected_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every game that fails validation to `rejected_games`, with its rejection reason.

    `reason` is the first failed rule, in the order 'row_count', 'sides', 'league', 'champion',
    'winner'. Every game appears either here or in `all_matches`.
    """
    inputs = Inputs(spark, data_dir)
    report = find_invalid_games(inputs.vocabulary.encode(inputs.picks()))
    return Store(spark, output_dir).write("rejected_games", report)


def repair_rejected_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the rows of rejected games, correct misspelt names, and revalidate.

    Returns one row per rejected game, with counts of dropped and renamed rows, and either its match
    columns or the `reason` it is still invalid. Overwrites `recovered_games`, which can be unioned
    with `all_matches`, and `still_rejected`.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    feeds = inputs.table("pro_picks"), inputs.table("ladder_picks")
    repairs = materialize(
        repair_games(*feeds, inputs.vocabulary, inputs.alias_suggestions())
    )
    tables = {
        "repairs": repairs,
        "recovered_games": repairs.filter("reason IS NULL").select(
            *GAME_KEY, *MATCH_COLUMNS
        ),
        "still_rejected": repairs.filter("reason IS NOT NULL").drop(*MATCH_COLUMNS),
    }
    store.commit(replace=tables)
    return store.read("repairs")


def pro_game_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the tournament picks have ten rows per game, both in total and for each game.

    Returns one row. The totals can pass despite invalid games, as missing and extra rows offset.
    """
    return quality.summarize_game_sizes(Inputs(spark, data_dir).table("pro_picks"))


def winner_disagreements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find games whose two sides don't report the same winner.

    Writes `winner_disagreements`, sorted by game id. With `strict`, any such game fails the job.
    """
    report = quality.find_winner_conflicts(Inputs(spark, data_dir).picks(), strict)
    return Store(spark, output_dir).write(
        "winner_disagreements", report.sort("gameid", "source")
    )


def example_shape_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count, per split, the saved examples that lack two complete teams or a label.

    With `strict`, any malformed example fails the job.
    """
    inputs = Inputs(spark, data_dir)
    return build_validation_report(inputs.table("saved_examples"), inputs.index, strict)


def cross_source_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games duplicated across sources, and report whether the duplicates are consistent.

    A union of the sources counts these games more than once. Only valid games are compared.
    """
    return find_cross_source_duplicates(Inputs(spark, data_dir).games())


def unknown_champion_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary champion names in the picks, with the number of games each affects.

    Scans every raw row, regardless of game or region. `last_played` helps distinguish a new
    champion from an old misspelling.
    """
    return Inputs(spark, data_dir).unknown_names()


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases by matching each unknown name to a known spelling within edit distance 2.

    ASCII case is ignored. An unmatched name has a null `champion` and may be a new champion.
    """
    return Inputs(spark, data_dir).alias_suggestions()


def extend_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add newly seen champions to the vocabulary, preserving the indexes that models rely on.

    Likely misspellings are not added. Writes `vocabulary` and `earlier_vocabulary`.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    previous_vocab = inputs.table("champions")
    extended_vocab = vocabulary.extended_vocabulary(
        previous_vocab, inputs.alias_suggestions()
    )
    store.commit(
        replace={"vocabulary": extended_vocab, "earlier_vocabulary": previous_vocab}
    )
    return store.read("vocabulary")


def observed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary from the tournament picks, for use when there is no fixed champion list.

    Indexes start at 0 and follow byte order, so they are deterministic for a given set of names.
    """
    picks = standardize_pro_picks(Inputs(spark, data_dir).table("pro_picks"))
    return vocabulary.build_vocabulary_from_picks(picks)
