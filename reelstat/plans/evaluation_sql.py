"""DuckDB expected-result SQL for model comparison, back-tests, recommendations and the refresh job."""

from reelstat.plans.ingest_sql import APPEND_RATING_DROPS_SQL, MERGE_MOVIE_CATALOG_SQL
from reelstat.plans.model_sql import FULL_LOG_MODEL, MODEL, SPLIT, _biases

MODEL_COMPARISON_SQL = f"""
WITH {MODEL},
first AS (SELECT user_id, min(ts) AS first_ts FROM ratings GROUP BY user_id),
x AS (SELECT s.*, b_i, b_u, mu, rating - mu - b_i - b_u AS e, floor(sqrt((ts - first_ts) / 86400.0)) AS step
      FROM ({SPLIT}) s JOIN bi USING (movie_id) JOIN bu USING (user_id) JOIN first USING (user_id), mu),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
bg AS (SELECT genre, sum(e) / (count(*) + 4.775) AS b_g FROM x JOIN g USING (movie_id) WHERE NOT is_validation GROUP BY genre),
mg AS (SELECT movie_id, avg(coalesce(b_g, 0)) AS b_g FROM g LEFT JOIN bg USING (genre) GROUP BY movie_id),
bt AS (SELECT user_id, step, sum(e) / (count(*) + 4.775) AS b_t FROM x WHERE NOT is_validation AND step IS NOT NULL GROUP BY ALL),
v AS (SELECT * FROM x LEFT JOIN mg USING (movie_id) LEFT JOIN bt USING (user_id, step) WHERE is_validation)
SELECT 'mean' AS model, sqrt(avg(power(rating - mu, 2))) AS rmse FROM v
UNION ALL SELECT 'movie', sqrt(avg(power(rating - mu - b_i, 2))) FROM v
UNION ALL SELECT 'movie_user', sqrt(avg(power(e, 2))) FROM v
UNION ALL SELECT 'genre', sqrt(avg(power(e - coalesce(b_g, 0), 2))) FROM v
UNION ALL SELECT 'time', sqrt(avg(power(e - coalesce(b_t, 0), 2))) FROM v
"""

# Years up to 2008 start at these seconds; later and broken stamps are in no tested year.
YEARS = ("SELECT CAST(y AS INTEGER) AS rate_year, epoch(make_date(y, 1, 1)) AS a, epoch(make_date(y + 1, 1, 1)) AS z "
         "FROM range(1996, 2009) r(y)")

YEARLY_BACKTEST_SQL = f"""
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
y AS ({YEARS}),
t AS (SELECT rate_year, r.* FROM r JOIN y ON ts < a),
mu AS (SELECT rate_year, avg(rating) AS mu FROM t GROUP BY rate_year),
bi AS (SELECT rate_year, movie_id, sum(rating - mu) / (count(*) + 4.775) AS b_i FROM t JOIN mu USING (rate_year) GROUP BY ALL),
bu AS (SELECT rate_year, user_id, sum(rating - mu - b_i) / (count(*) + 4.775) AS b_u
       FROM t JOIN mu USING (rate_year) JOIN bi USING (rate_year, movie_id) GROUP BY ALL)
SELECT rate_year, count(*) AS n, count(b_i + b_u) AS n_known,
       sqrt(avg(power(rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0), 2))) AS rmse,
       sqrt(avg(power(rating - mu, 2))) AS naive_rmse
FROM (SELECT rate_year, r.* FROM r JOIN y ON ts >= a AND ts < z) JOIN mu USING (rate_year)
     LEFT JOIN bi USING (rate_year, movie_id) LEFT JOIN bu USING (rate_year, user_id)
GROUP BY rate_year
"""

RECOMMEND_MOVIES_SQL = f"""
WITH {FULL_LOG_MODEL},
c AS (SELECT user_id, b_u, m.movie_id, title, b_i FROM bu, movies m JOIN bi USING (movie_id)
      WHERE NOT EXISTS (FROM ratings r WHERE r.user_id = bu.user_id AND r.movie_id = m.movie_id)),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(b_i, 9) DESC, movie_id) AS INTEGER) AS rank FROM c)
SELECT user_id, rank, movie_id, title, mu + b_i + b_u AS pred FROM k, mu WHERE rank <= 10
"""

REFRESH_RUN_SQL = f"""
WITH {_biases(f"SELECT DISTINCT user_id, movie_id, rating, ts FROM ({APPEND_RATING_DROPS_SQL}) WHERE rating IS NOT NULL", "4.775")}
SELECT movie_id, title, genres, coalesce(n, 0) AS n, coalesce(b_i, 0) AS b_i, mu + coalesce(b_i, 0) AS score
FROM ({MERGE_MOVIE_CATALOG_SQL}) LEFT JOIN bi USING (movie_id), mu
"""

ORACLES = {
    "refresh_run": REFRESH_RUN_SQL,
}
