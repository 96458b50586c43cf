"""Jobs that clean raw picks and aggregate them into games."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from draftlake.conventions import GAME_KEY, GAME_LABELS
from draftlake.jobs.inputs import Inputs
from draftlake.operators import matchups
from draftlake.operators import team_lists as lists
from draftlake.operators.cleaning import clean, clean_ladder, clean_pro
from draftlake.operators.games import explode_picks
from draftlake.operators.vocabulary import Vocabulary
from draftlake.sources.csv_files import Paths
from draftlake.sources.feeds import validate_regions
from draftlake.sources.store import Store


def pro_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    pro_csv: Paths | None = None,
) -> DataFrame:
    """Clean the tournament picks into one labelled row per game, with both teams encoded.

    A game is valid if it has ten rows, five per side, one league, only known champions and a
    consistent winner. Writes `matches`, `rejected_games` and `vocabulary`. With `strict`, an
    invalid game fails the job instead. `pro_csv` specifies CSV files to read instead of the picks
    table; unparseable input goes to `rejected_files` and `malformed_records`, or fails the job
    when `strict` is set.
    """
    inputs = Inputs(spark, data_dir)
    picks = pro_csv or inputs.table("pro_picks")
    cleaned = clean_pro(picks, Vocabulary(inputs.table("champions")), strict)
    return cleaned.save(Store(spark, output_dir)).drop("source")


def ladder_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regions: Iterable[str] | None = None,
    strict: bool = False,
    ladder_csv: Mapping[str, Paths] | None = None,
) -> DataFrame:
    """Clean the regional ladder picks into one labelled row per game, resolving aliases.

    Uses the same validation and outputs as `pro_matches`. An unknown region fails before any data
    is read. `ladder_csv` maps regions to CSV files to read instead of the picks table. `regions`
    defaults to all regions, or to all regions in `ladder_csv`.
    """
    regions = None if regions is None else validate_regions(regions)
    inputs = Inputs(spark, data_dir)
    picks = ladder_csv or inputs.table("ladder_picks")
    cleaned = clean_ladder(picks, inputs.vocabulary, regions, strict=strict)
    return cleaned.save(Store(spark, output_dir)).withColumnRenamed("source", "region")


def all_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the valid games from tournaments and all ladder regions, without deduplicating.

    Writes `matches`, partitioned by source, along with `rejected_games` and `vocabulary`.
    """
    inputs = Inputs(spark, data_dir)
    return clean(inputs.picks(), inputs.vocabulary).save(Store(spark, output_dir))


def game_picks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid game's ten picks to `picks` in a common schema, partitioned by source.

    Slots follow file order. The day, patch and tier come from the game's first row, and an
    unknown position or ban is null.
    """
    picks = explode_picks(Inputs(spark, data_dir).games(*GAME_LABELS, with_bans=True))
    return Store(spark, output_dir).write("picks", picks, partition_by="source")


def team_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tournament team's encoded champions in file order, including invalid teams.

    Returns one row per game id, league, side and result, for inspecting what cleaning would reject.
    Unknown names become null elements, and lists may have any length.
    """
    inputs = Inputs(spark, data_dir)
    parts = lists.build_team_list_parts(
        inputs.table("pro_picks"), inputs.table("champions")
    )
    return lists.merge_team_list_parts(parts)


def team_list_parts(
    spark: SparkSession, data_dir: str, part_lines: int = 65_536
) -> DataFrame:
    """Return the `team_lists` champion lists in chunks, to bound row size for skewed game ids.

    A team has one row per chunk of `part_lines` lines in which it occurs, and `part` is the chunk's
    first line number. Concatenating the chunks in `part` order gives the team's full list.
    """
    inputs = Inputs(spark, data_dir)
    return lists.build_team_list_parts(
        inputs.table("pro_picks"), inputs.table("champions"), part_lines
    )


def paired_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid tournament games, plus those recovered by pairing two complete teams.

    Includes the columns of `pro_matches`. `recovered` flags games originally rejected for extra or
    duplicate rows. `shared_id` flags recovered games whose id covers multiple games, such as a
    placeholder id.
    """
    inputs = Inputs(spark, data_dir)
    return lists.build_paired_games(
        inputs.table("pro_picks"), inputs.table("champions")
    )


def matchup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two keys per game: one for its ten champions and one for its two lineups.

    Neither depends on side or slot. `team_key` preserves team membership; `matchup_id` doesn't.
    """
    keyed_games = matchups.with_matchup_keys(Inputs(spark, data_dir).games())
    return keyed_games.select(*GAME_KEY, "matchup_id", "team_key")


def matchup_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of games and distinct matchups, per source and overall ('all').

    Far fewer matchups than games would let a model memorise drafts. Games are not deduplicated.
    """
    return matchups.count_distinct_matchups(Inputs(spark, data_dir).games())


def repeated_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lineups that played each other more than once, with their win counts.

    `first_team_wins` counts wins for the first lineup in `team_key`, regardless of side.
    """
    return matchups.find_rematches(Inputs(spark, data_dir).games())
