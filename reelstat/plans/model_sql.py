"""DuckDB expected-result SQL for the split and the bias model (window-based, for checking)."""

# Rated rows with their stratum under the distinct exact quartiles of the rating.
STRATA = """
WITH r AS (SELECT row_id, user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL),
bl AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS bs FROM r)
SELECT r.*, 1 + len(list_filter(bs[2:len(bs) - 1], lambda x: x < rating)) AS stratum FROM r, bl
"""

# The seeded hold-out: per stratum the ceil(0.1 n) rows with the smallest md5('1:0:' || row_id).
HOLDOUT = f"""
SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('1:0:' || row_id), row_id)
          <= ceil(count(*) OVER (PARTITION BY stratum) * CAST(0.1 AS DOUBLE)) AS held_out
FROM ({STRATA})
"""

CHECKED = f"""
WITH h AS ({HOLDOUT}),
u AS (SELECT user_id, bool_or(NOT held_out) AS user_seen FROM h GROUP BY user_id),
m AS (SELECT movie_id, bool_or(NOT held_out) AS item_seen FROM h GROUP BY movie_id)
SELECT h.*, user_seen, item_seen FROM h JOIN u USING (user_id) JOIN m USING (movie_id)
"""

SPLIT = f"SELECT *, held_out AND user_seen AND item_seen AS is_validation FROM ({CHECKED})"

STRATIFIED_HOLDOUT_SQL = f"SELECT row_id, held_out FROM ({HOLDOUT})"

COLD_START_REPAIR_SQL = f"""
SELECT row_id, user_id, movie_id,
       CASE WHEN NOT user_seen AND NOT item_seen THEN 'both' WHEN NOT user_seen THEN 'user' ELSE 'movie' END AS reason
FROM ({CHECKED}) WHERE held_out AND NOT (user_seen AND item_seen)
"""

SPLIT_TRAIN_VALIDATION_SQL = f"""
SELECT row_id, user_id, movie_id, rating, ts, title, genres, is_validation
FROM ({SPLIT}) LEFT JOIN movies USING (movie_id)
"""

TRAIN = f"SELECT row_id, user_id, movie_id, rating, ts FROM ({SPLIT}) WHERE NOT is_validation"
VALID = f"SELECT row_id, user_id, movie_id, rating, ts FROM ({SPLIT}) WHERE is_validation"

GLOBAL_MEAN_SQL = f"SELECT avg(rating) AS mu, count(*) AS n_train FROM ({TRAIN})"


def _biases(train: str, lam: str) -> str:
    """CTEs mu, bi, bu for the model fitted on ``train`` with shrinkage ``lam``."""
    return f"""
t AS ({train}),
mu AS (SELECT avg(rating) AS mu FROM t),
bi AS (SELECT movie_id, count(*) AS n, sum(rating - mu) / (count(*) + {lam}) AS b_i FROM t, mu GROUP BY movie_id),
bu AS (SELECT user_id, count(*) AS n, sum(rating - mu - b_i) / (count(*) + {lam}) AS b_u
       FROM t JOIN bi USING (movie_id), mu GROUP BY user_id)
"""


MODEL = _biases(TRAIN, "4.775")

ITEM_BIAS_SQL = f"WITH {MODEL} SELECT movie_id, n, b_i FROM bi"
USER_BIAS_SQL = f"WITH {MODEL} SELECT user_id, n, b_u FROM bu"

PREDICTED = f"""
WITH {MODEL}
SELECT v.row_id, v.user_id, v.movie_id, v.rating, v.ts, mu + b_i + b_u AS pred
FROM ({VALID}) v LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
"""

PREDICT_VALIDATION_SQL = f"SELECT row_id, user_id, movie_id, rating, pred FROM ({PREDICTED})"

VALIDATION_RMSE_SQL = f"""
SELECT sqrt(avg(power(rating - pred, 2)) FILTER (WHERE pred IS NOT NULL)) AS rmse,
       count(pred) AS n_scored, count(*) FILTER (WHERE pred IS NULL) AS n_unscored
FROM ({PREDICTED})
"""

NAIVE_RMSE_SQL = f"""
SELECT mu, sqrt(avg(power(rating - mu, 2))) AS rmse
FROM ({VALID}) v, (SELECT avg(rating) AS mu FROM ({TRAIN})) GROUP BY mu
"""

LAMBDA_SWEEP_SQL = f"""
WITH t AS ({TRAIN}), v AS ({VALID}),
lam AS (SELECT i * 0.25 AS lam FROM range(41) g(i)),
mu AS (SELECT avg(rating) AS mu FROM t),
bi AS (SELECT lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b_i FROM t, mu, lam GROUP BY lam, movie_id),
bu AS (SELECT lam, user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
       FROM t JOIN bi USING (movie_id), mu GROUP BY lam, user_id)
SELECT lam AS "lambda", sqrt(avg(power(rating - (mu + b_i + b_u), 2))) AS rmse
FROM v, mu, lam JOIN bi USING (lam) JOIN bu USING (lam)
WHERE bi.movie_id = v.movie_id AND bu.user_id = v.user_id
GROUP BY lam
"""

RESIDUAL_BY_GENRE_SQL = f"""
SELECT genre, count(*) AS n, avg(rating - pred) AS mean_residual
FROM ({PREDICTED}) p JOIN (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) g
  USING (movie_id)
GROUP BY genre
"""

RESIDUAL_BY_RATING_YEAR_SQL = f"""
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS INTEGER) AS rate_year,
       count(*) AS n, avg(rating - pred) AS mean_residual
FROM ({PREDICTED}) WHERE ts IS NOT NULL GROUP BY 1
"""

SPLIT_PROFILE_SQL = f"""
SELECT CASE WHEN is_validation THEN 'validation' ELSE 'train' END AS side, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, min(rating) AS min,
       quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median, avg(rating) AS mean,
       quantile_cont(rating, 0.75) AS q3, max(rating) AS max
FROM ({SPLIT}) GROUP BY 1
"""

# Scoring new drops with the model fitted on every rated row of the log.
FULL_LOG_MODEL = _biases("SELECT row_id, user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL", "4.775")


def score_rating_drops_sql(ingested: str) -> str:
    return f"""
WITH {FULL_LOG_MODEL}
SELECT d.file, d.line_no, d.user_id, d.movie_id, d.rating, mu + b_i + b_u AS pred,
       d.rating - (mu + b_i + b_u) AS error
FROM ({ingested}) d LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
"""


ORACLES = {
    "stratified_holdout": STRATIFIED_HOLDOUT_SQL,
    "cold_start_repair": COLD_START_REPAIR_SQL,
    "split_train_validation": SPLIT_TRAIN_VALIDATION_SQL,
    "global_mean": GLOBAL_MEAN_SQL,
    "item_bias": ITEM_BIAS_SQL,
    "user_bias": USER_BIAS_SQL,
    "predict_validation": PREDICT_VALIDATION_SQL,
    "validation_rmse": VALIDATION_RMSE_SQL,
    "naive_rmse": NAIVE_RMSE_SQL,
    "lambda_sweep": LAMBDA_SWEEP_SQL,
    "residual_by_genre": RESIDUAL_BY_GENRE_SQL,
    "residual_by_rating_year": RESIDUAL_BY_RATING_YEAR_SQL,
    "split_profile": SPLIT_PROFILE_SQL,
}
