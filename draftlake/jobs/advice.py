"""Jobs that generate recommendations for draft requests.

Requests are deduplicated. Null, unknown and duplicate champions in their lists are ignored, and
ties go to the lower champion index. `model_dir` and `games_dir` take the output of a training job
and of `publish_statistics`, overriding the stored model and the raw picks respectively.
"""

from pyspark.sql import DataFrame, SparkSession

from draftlake.jobs.inputs import Inputs
from draftlake.operators import advice, draft_planning, request_history
from draftlake.operators.champion_stats import compute_position_rates
from draftlake.operators.pairings import head_to_head
from draftlake.operators.players import recommend_unplayed_champions


def recommend_synergy_picks(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Suggest the five available champions that add most synergy to each partial team.

    Handles requests with one to four allies. A champion is available unless it is picked or banned,
    and its `gain` is the change in the team's score, which may be negative.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    return advice.synergy_picks(inputs.table("draft_requests"), inputs.synergy_model)


def complete_team(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fill each partial team to five champions by greedily adding the best synergy pick.

    Returns one row per added champion. Unlike independent suggestions, each `step` accounts for
    the champions added before it.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    return advice.complete_teams(inputs.table("draft_requests"), inputs.synergy_model)


def recommend_swaps(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Suggest the single champion swap that adds most synergy to each full team.

    Returns the champion to drop, its replacement and the net `gain`. Teams that no single swap
    improves are omitted.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    return advice.best_swaps(inputs.table("draft_requests"), inputs.synergy_model)


def recommend_counter_picks(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Suggest the five available champions with the best record against the enemy picks.

    Handles requests with at least one enemy and an open slot. The `score` is the win rate over all
    matchups with those enemies, smoothed towards 50% so that small samples don't dominate.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    head_to_head_stats = head_to_head(inputs.games())
    return advice.recommend_counters(
        inputs.table("draft_requests"), head_to_head_stats, inputs.index
    )


def recommend_bans(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Suggest five bans: the available champions with the most net wins against the allies.

    The `threat` is wins minus losses against the allies, so a champion must be both common and
    strong to rank high. Only champions with a positive threat are returned.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    head_to_head_stats = head_to_head(inputs.games())
    return advice.bans_for_allies(
        inputs.table("draft_requests"), head_to_head_stats, inputs.index
    )


def personal_pick_suggestions(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Suggest three picks from the requesting player's ladder history as of the request date.

    Only games from earlier UTC days count, so requests can be replayed without look-ahead bias.
    The `score` is the Laplace-smoothed win rate (one extra win and loss). Guests get no rows.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    requests = inputs.table("draft_requests")
    return request_history.recommend_personal_picks(
        requests, inputs.ladder_games(), inputs.index
    )


def request_filtered_stats(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Return the five most played champions for each request's region, tier and date range.

    A null filter matches everything, and date ranges are inclusive. `games` is the number of
    matching games; requests that match none are omitted.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    requests = inputs.table("draft_requests")
    games = inputs.games("tier")
    return request_history.find_most_played_by_filter(requests, games)


def lineup_history(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute historical results for each request's allies, overall and against its enemies.

    Returns one row per request with at least two allies. `teams` counts the teams containing all
    the allies; `faced` counts the subset whose opponents contained all the enemies.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    requests = inputs.table("draft_requests")
    return request_history.compute_lineup_stats(requests, inputs.games(), inputs.index)


def draft_win_probabilities(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the win probability and the five best next picks for each unfinished draft.

    Handles requests with an open slot and at most five enemies. The neural model reads the picks in
    list order, imputes an average champion for each open slot, and scores the allies on both sides.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    return draft_planning.rank_next_picks(
        inputs.table("draft_requests"), inputs.neural_model
    )


def fill_open_positions(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Infer which positions a partial team has filled, and suggest a champion for each open one.

    Returns five rows per request with one to four allies. An open position gets the best-scoring
    available champion that mainly plays it, or null if there is none.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    position_rates = compute_position_rates(inputs.games())
    return draft_planning.plan_positions(
        inputs.table("draft_requests"), position_rates, inputs.index
    )


def champions_to_learn(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Suggest three unplayed champions per ladder player using collaborative filtering.

    Champions are similar if the same players pick them. The `score` is a champion's mean similarity
    to all of the player's picks; only positive scores are returned.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return recommend_unplayed_champions(inputs.ladder_games(), inputs.index)
