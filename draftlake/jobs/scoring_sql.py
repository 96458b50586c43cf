"""DuckDB SQL equivalents of the scoring and evaluation jobs."""

from draftlake.jobs.datasets_sql import EXAMPLES
from draftlake.jobs.matches_sql import GAME_PICKS

DOT_PRODUCTS = """
dots AS (
    SELECT a.champion_idx AS a, b.champion_idx AS b,
           list_dot_product(a.synergy_vec::DOUBLE[], b.synergy_vec::DOUBLE[]) AS dot
    FROM champion_vectors a, champion_vectors b
)"""

PREDICTION = """
logit, 1 / (1 + exp(-logit)) AS probability, (logit > 0)::INT AS predicted,
greatest(logit, 0) + ln(1 + exp(-abs(logit))) - result_binary * logit AS loss"""


def team_scores_sql(games_table: str, group_key: str) -> str:
    """Build a query for the synergy `blue_score` and `red_score` per `group_key`."""
    return f"""
    SELECT {group_key},
           list_sum(list(blue.dot ORDER BY blue.dot)) AS blue_score,
           list_sum(list(red.dot ORDER BY red.dot)) AS red_score
    FROM {games_table}
    JOIN (SELECT i, j FROM range(1, 6) one(i), range(1, 6) other(j)) ON i <> j
    JOIN dots blue ON blue.a = blue_champions[i] AND blue.b = blue_champions[j]
    JOIN dots red ON red.a = red_champions[i] AND red.b = red_champions[j]
    GROUP BY {group_key}"""


def _hidden_layer_sql(layer: int) -> str:
    return f"""
input_{layer + 1} AS (
    SELECT example_id, list(greatest(bias + list_dot_product(w, x), 0) ORDER BY unit) AS x
    FROM input_{layer} JOIN units ON layer = {layer} GROUP BY example_id
)"""


_SYNERGY = f"""{DOT_PRODUCTS},
synergy AS (
    SELECT * EXCLUDE (logit), {PREDICTION}
    FROM (
        SELECT *, blue_score - red_score AS logit
        FROM examples JOIN ({team_scores_sql("examples", "example_id")}) USING (example_id)
    )
)"""

SYNERGY = f"{EXAMPLES}, {_SYNERGY}"

_PICK_SLOTS = """
seats AS (
    SELECT *, (seat <= 5) = (result_binary = 1) AS won
    FROM (
        SELECT example_id, split, result_binary, blue_champions || red_champions AS everyone,
               unnest(everyone) AS champion_idx, generate_subscripts(everyone, 1) AS seat
        FROM examples
    )
)"""

_FEATURES = f"""{_PICK_SLOTS},
featured AS (
    SELECT example_id, split, result_binary, flatten(list(neural_vec ORDER BY seat)) AS features
    FROM seats JOIN champion_vectors USING (champion_idx) GROUP BY example_id, split, result_binary
)"""

_NETWORK = f"""
units AS (SELECT layer, unit, w::DOUBLE[] AS w, bias::DOUBLE AS bias FROM dense_layers),
{",".join(_hidden_layer_sql(layer) for layer in range(3))},
outputs AS (
    SELECT example_id, bias + list_dot_product(w, x) AS logit FROM input_3 JOIN units ON layer = 3
)"""

_NEURAL = f"""{_FEATURES},
input_0 AS (SELECT example_id, features::DOUBLE[] AS x FROM featured),
{_NETWORK},
neural AS (SELECT * EXCLUDE (logit), {PREDICTION} FROM examples JOIN outputs USING (example_id))"""

_PREDICTIONS = f"""{_SYNERGY}, {_NEURAL},
predictions AS (
    SELECT 'synergy' AS model, * FROM synergy
    UNION ALL BY NAME
    SELECT 'neural' AS model, * FROM neural
)"""

_BOTH_MODELS = f"{EXAMPLES}, {_PREDICTIONS}"

SYNERGY_PREDICTIONS_SQL = f"""WITH {SYNERGY}
SELECT example_id, split, result_binary, blue_score, red_score, logit, probability, predicted, loss
FROM synergy"""

NEURAL_PREDICTIONS_SQL = f"""WITH {EXAMPLES}, {_NEURAL}
SELECT example_id, split, result_binary, logit, probability, predicted, loss FROM neural"""

DRAFT_FEATURES_SQL = f"WITH {EXAMPLES}, {_FEATURES} SELECT * FROM featured"

NEURAL_SIDE_SWAP_SQL = f"""WITH {EXAMPLES}, {_FEATURES},
input_0 AS (
    SELECT [example_id, 0] AS example_id, features::DOUBLE[] AS x FROM featured
    UNION ALL
    SELECT [example_id, 1], (features[321:640] || features[1:320])::DOUBLE[] FROM featured
),
{_NETWORK}
SELECT outputs.example_id[1] AS example_id,
       max(1 / (1 + exp(-logit))) FILTER (outputs.example_id[2] = 0) AS as_blue,
       max(1 - 1 / (1 + exp(-logit))) FILTER (outputs.example_id[2] = 1) AS as_red,
       (as_blue + as_red) / 2 AS side_free,
       (as_blue > 0.5) <> (as_red > 0.5) AS side_decides
FROM outputs GROUP BY 1"""

EVALUATE_MODELS_SQL = f"""WITH {_BOTH_MODELS},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY model, split ORDER BY example_id) - 1) // 12 AS batch
    FROM predictions
),
batches AS (SELECT model, split, avg(loss) AS loss FROM batched GROUP BY model, split, batch)
SELECT model, split, count(*) AS examples,
       100 * avg((predicted = result_binary)::INT) AS accuracy, avg(loss) AS mean_loss,
       (SELECT avg(loss) FROM batches b WHERE b.model = p.model AND b.split = p.split)
           AS batch_loss,
       avg(predicted) AS blue_share
FROM predictions p GROUP BY model, split"""

COMPARE_MODELS_BY_LEAGUE_SQL = f"""WITH {SYNERGY}, {_NEURAL},
paired AS (
    SELECT s.split, s.league, s.result_binary, s.loss AS s_loss, n.loss AS n_loss,
           s.predicted = s.result_binary AS s_right, n.predicted = s.result_binary AS n_right
    FROM synergy s JOIN neural n USING (example_id)
)
SELECT split, league, count(*) AS examples,
       count(*) FILTER (s_right AND n_right) AS both_right,
       count(*) FILTER (s_right AND NOT n_right) AS only_synergy,
       count(*) FILTER (n_right AND NOT s_right) AS only_neural,
       count(*) FILTER (NOT s_right AND NOT n_right) AS both_wrong,
       count(*) FILTER (result_binary = 1) AS blue_wins,
       avg(s_loss) AS synergy_loss, avg(n_loss) AS neural_loss
FROM paired GROUP BY split, league"""

MODEL_CALIBRATION_SQL = f"""WITH {_BOTH_MODELS}
SELECT model, split, least(floor(10 * probability), 9)::INT AS bin, count(*) AS examples,
       avg(probability) AS mean_probability, avg(result_binary) AS blue_win_rate,
       avg((probability - result_binary) ^ 2) AS brier
FROM predictions GROUP BY ALL"""

MODEL_AUC_SQL = f"""WITH {_BOTH_MODELS},
ranked AS (
    SELECT *, (rank() OVER by_logit + count(*) OVER by_logit) / 2 AS mid_rank
    FROM predictions WINDOW by_logit AS (PARTITION BY model, split ORDER BY round(logit, 9))
)
SELECT model, split,
       count(*) FILTER (result_binary = 1) AS blue_wins,
       count(*) FILTER (result_binary = 0) AS red_wins,
       (sum(mid_rank * result_binary) - blue_wins * (blue_wins + 1) / 2)
           / nullif(blue_wins * red_wins, 0) AS auc
FROM ranked GROUP BY model, split"""

MODEL_VS_OBSERVED_SYNERGY_SQL = f"""WITH {SYNERGY}, {_PICK_SLOTS},
members AS (
    SELECT DISTINCT example_id, won, champion_idx,
           CASE WHEN seat <= 5 THEN probability ELSE 1 - probability END AS chance
    FROM seats JOIN synergy USING (example_id)
)
SELECT one.champion_idx AS champion_a, other.champion_idx AS champion_b, count(*) AS teams,
       avg(won::INT) AS observed_rate, avg(one.chance) AS predicted_rate,
       2 * any_value(dot) AS model_synergy
FROM members one
JOIN members other USING (example_id, won)
JOIN dots ON a = one.champion_idx AND b = other.champion_idx AND a < b
GROUP BY 1, 2"""

RECOMMENDATION_BACKTEST_SQL = f"""WITH {EXAMPLES}, {DOT_PRODUCTS}, {_PICK_SLOTS},
gains AS (
    SELECT pick.example_id, pick.seat, b AS candidate, sum(dot) AS gain
    FROM seats pick
    JOIN seats fellow ON fellow.example_id = pick.example_id AND fellow.won = pick.won
                     AND fellow.seat <> pick.seat
    JOIN dots ON a = fellow.champion_idx
    GROUP BY ALL
),
ranked AS (
    SELECT example_id, seat, split, won,
           1 + count(*) FILTER (
               other.gain > own.gain AND NOT list_contains(everyone, other.candidate)
           ) AS advice_rank
    FROM seats
    JOIN gains own USING (example_id, seat)
    JOIN gains other USING (example_id, seat)
    WHERE own.candidate = champion_idx
    GROUP BY example_id, seat, split, won
)
SELECT split, advice_rank::INT AS advice_rank, count(*) AS picks, count(*) FILTER (won) AS wins,
       wins / picks AS win_rate
FROM ranked GROUP BY 1, 2"""

MODEL_DRIFT_BY_PATCH_SQL = f"""WITH {GAME_PICKS},
examples AS (
    SELECT DISTINCT source || '/' || gameid AS example_id, 'test' AS split, patch,
           blue_champions, red_champions, result_binary
    FROM matches JOIN game_picks USING (source, gameid)
), {_PREDICTIONS}
SELECT model, patch, count(*) AS games,
       (SELECT count(*) FROM examples e WHERE e.patch IS NOT DISTINCT FROM predictions.patch)
           - games AS unscored_games,
       100 * count(*) FILTER (predicted = result_binary) / games AS accuracy,
       avg(loss) AS mean_loss,
       accuracy - 100 * greatest(avg(result_binary), 1 - avg(result_binary)) AS edge
FROM predictions GROUP BY model, patch"""
