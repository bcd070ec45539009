"""DuckDB expected-result SQL for the descriptive analyses, over views named like the tables.

Used by the tests to check the Spark plans; the SQL states each result in the plainest way
(windows over whole tables included), which is fine for checking on small data.
"""

# UTC calendar year of epoch seconds, whatever their size.
RATE_YEAR = "year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER))"
# Production year: the four characters before the title's last one, when all digits.
PROD_YEAR = ("CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}') "
             "THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END")

DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       CAST(min(y) AS INTEGER) AS min_prod_year, CAST(max(y) AS INTEGER) AS max_prod_year,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings r LEFT JOIN (SELECT movie_id, {PROD_YEAR} AS y FROM movies) m USING (movie_id)
WHERE rating IS NOT NULL
"""

RATING_DOMAIN_SQL = """
SELECT rating, count(*) AS n, CAST(row_number() OVER (ORDER BY rating) AS INTEGER) AS rank
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

PRODUCTION_YEAR_COUNTS = f"""
SELECT y AS prod_year, count(*) AS n
FROM ratings r JOIN (SELECT movie_id, {PROD_YEAR} AS y FROM movies) m USING (movie_id)
WHERE rating IS NOT NULL AND y IS NOT NULL GROUP BY y
"""

TOP_PRODUCTION_YEARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, prod_year) AS INTEGER) AS rank, prod_year, n
FROM ({PRODUCTION_YEAR_COUNTS}) ORDER BY n DESC, prod_year LIMIT 10
"""

RATINGS_BY_PRODUCTION_YEAR_SQL = f"""
SELECT prod_year, n, prod_year BETWEEN 1990 AND 2000 AS in_zoom FROM ({PRODUCTION_YEAR_COUNTS})
"""

YEAR_COUNTS = f"""
SELECT CAST({RATE_YEAR} AS INTEGER) AS rate_year, count(*) AS n
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

RATINGS_BY_YEAR_SQL = f"""
SELECT rate_year, n, CAST(row_number() OVER (ORDER BY n DESC, rate_year) AS INTEGER) AS rank FROM ({YEAR_COUNTS})
"""

YEARLY_VOLUME_RATIO_SQL = f"""
SELECT max(n) AS max_n, min(n) AS min_n, CAST(max(n) AS DOUBLE) / min(n) AS ratio
FROM ({YEAR_COUNTS}) WHERE rate_year > 1995 AND rate_year < 2009
"""

YEARLY_VOLUME_TREND_SQL = f"""
SELECT CASE WHEN count(*) >= 2 THEN regr_slope(n, rate_year) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(n, rate_year) END AS intercept,
       count(*) AS n_years
FROM (SELECT CAST(rate_year AS DOUBLE) AS rate_year, CAST(n AS DOUBLE) AS n FROM ({YEAR_COUNTS})
      WHERE rate_year > 1995 AND rate_year < 2009)
"""

RATING_MOMENTS_SQL = """
WITH v AS (SELECT row_id, rating FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT avg(rating) AS mean, median(rating) AS median, stddev_samp(rating) AS sd, count(*) AS n FROM v),
c AS (SELECT avg(power(rating - mean, 2)) AS m2, avg(power(rating - mean, 3)) AS m3,
             avg(power(rating - mean, 4)) AS m4 FROM v, s),
mode AS (SELECT rating AS mode FROM v GROUP BY rating ORDER BY count(*) DESC, min(row_id) LIMIT 1)
SELECT mean, median, mode, sd, m3 / power(m2, 1.5) AS skewness, m4 / (m2 * m2) AS kurtosis FROM s, c, mode
"""

MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
           ORDER BY n DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, title, n
FROM c LEFT JOIN movies USING (movie_id)
"""

MOVIE_COUNT_FREQUENCIES_SQL = """
WITH k AS (SELECT count(*) AS k FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
f AS (SELECT k AS number_of_ratings, count(*) AS number_of_movies FROM k GROUP BY k)
SELECT * FROM (
  SELECT 'smallest' AS list, CAST(row_number() OVER (ORDER BY number_of_ratings) AS INTEGER) AS rank,
         number_of_ratings, number_of_movies FROM f)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'commonest' AS list,
         CAST(row_number() OVER (ORDER BY number_of_movies DESC, number_of_ratings) AS INTEGER) AS rank,
         number_of_ratings, number_of_movies FROM f)
WHERE rank <= 10
"""


def _best_and_worst(min_n: int) -> str:
    return f"""
WITH m AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM ratings
           WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= {min_n}),
r AS (SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY mean_rating DESC, movie_id) AS INTEGER) AS rank, *
      FROM m
      UNION ALL
      SELECT 'worst', CAST(row_number() OVER (ORDER BY mean_rating, movie_id) AS INTEGER), * FROM m)
SELECT side, rank, movie_id, title, mean_rating, n FROM r LEFT JOIN movies USING (movie_id) WHERE rank <= 10
"""


BEST_AND_WORST_MOVIES_SQL = _best_and_worst(1)
BEST_AND_WORST_SUPPORTED_SQL = _best_and_worst(20)

MOST_ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

USER_COUNT_FREQUENCIES_SQL = """
WITH k AS (SELECT count(*) AS k FROM ratings WHERE rating IS NOT NULL GROUP BY user_id),
f AS (SELECT k AS number_of_ratings, count(*) AS number_of_users FROM k GROUP BY k)
SELECT number_of_ratings, number_of_users,
       row_number() OVER (ORDER BY number_of_users DESC, number_of_ratings) <= 10 AS top10
FROM f
"""

USER_MEAN_MOMENTS_SQL = """
WITH u AS (SELECT avg(rating) AS x FROM ratings WHERE rating IS NOT NULL GROUP BY user_id),
s AS (SELECT count(*) AS n_users, avg(x) AS mean, stddev_samp(x) AS sd FROM u),
c AS (SELECT avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3, avg(power(x - mean, 4)) AS m4 FROM u, s)
SELECT n_users, mean, sd, m3 / power(m2, 1.5) AS skewness, m4 / (m2 * m2) AS kurtosis FROM s, c
"""

MOVIE_PRODUCTION_YEARS_SQL = f"SELECT movie_id, title, {PROD_YEAR} AS prod_year FROM movies"

HEAD_TITLES_SQL = """
SELECT row_id, title FROM (SELECT row_id, movie_id FROM ratings ORDER BY row_id LIMIT 6)
LEFT JOIN movies USING (movie_id)
"""

MOVIE_STATS_SQL = f"""
SELECT movie_id, title, {PROD_YEAR} AS prod_year, n, mean_rating, sd_rating, first_ts, last_ts, n_users
FROM (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
             CASE WHEN count(*) >= 2 THEN stddev_samp(rating) END AS sd_rating,
             min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT user_id) AS n_users
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
LEFT JOIN movies USING (movie_id)
"""

USER_STATS_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       CASE WHEN count(*) >= 2 THEN stddev_samp(rating) END AS sd_rating,
       min(ts) AS first_ts, max(ts) AS last_ts, (max(ts) - min(ts)) / 86400.0 AS tenure_days
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

TIME_SINCE_FIRST_RATING_SQL = """
SELECT row_id, user_id, ts, first_ts, sqrt((ts - first_ts) / 86400.0) AS days_rel
FROM (SELECT row_id, user_id, ts, min(ts) OVER (PARTITION BY user_id) AS first_ts FROM ratings WHERE ts IS NOT NULL)
"""


def _histogram(values_sql: str, bins: int, extra: str = "") -> str:
    """Equal-width bins centred on multiples of w = (hi - lo) / (bins - 1), right-closed."""
    return f"""
WITH v AS ({values_sql}),
lim AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
w AS (SELECT lo, hi, CASE WHEN hi > lo THEN (hi - lo) / {bins - 1} END AS w FROM lim),
first AS (SELECT *, CASE WHEN w IS NULL THEN 0 ELSE CAST(floor(lo / w - 0.5) AS BIGINT) + 1 END AS j0 FROM w),
b AS (SELECT CASE WHEN w IS NULL THEN 0
                  ELSE greatest(CAST(ceil(x / w - 0.5 - 1e-8) AS BIGINT), j0) END AS bin FROM v, first),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (SELECT unnest(range(j0, (SELECT max(bin) FROM b) + 1)) AS bin, w, lo FROM first)
SELECT {extra} grid.bin, CASE WHEN w IS NULL THEN lo ELSE grid.bin * w END AS bin_center, coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c USING (bin)
"""


RATING_DISTRIBUTION_SQL = (
    "SELECT * FROM (" + _histogram("SELECT rating AS x FROM ratings WHERE rating IS NOT NULL", 10, "'raw' AS series,")
    + ") UNION ALL SELECT * FROM ("
    + _histogram("SELECT round_even(rating, 0) AS x FROM ratings WHERE rating IS NOT NULL", 5, "'rounded' AS series,")
    + ")")

MOVIE_COUNTS = "SELECT count(*) AS k FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"
MOVIE_POPULARITY_DISTRIBUTION_SQL = (
    "SELECT * FROM (" + _histogram(f"SELECT CAST(k AS DOUBLE) AS x FROM ({MOVIE_COUNTS})", 50, "'linear' AS series,")
    + ") UNION ALL SELECT * FROM ("
    + _histogram(f"SELECT log10(k) AS x FROM ({MOVIE_COUNTS})", 200, "'log10' AS series,") + ")")

RATING_YEAR_HISTOGRAM_SQL = _histogram(
    f"SELECT CAST({RATE_YEAR} AS DOUBLE) AS x FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL", 30)

FORMATTED_OVERVIEW_SQL = f"""
WITH o AS ({DATASET_OVERVIEW_SQL}), r AS ({YEARLY_VOLUME_RATIO_SQL})
SELECT format('{{:,}}', n_ratings) AS n_ratings_text, format('{{:,}}', n_users) AS n_users_text,
       format('{{:,}}', n_movies) AS n_movies_text,
       CASE WHEN ratio IS NOT NULL THEN CAST(CAST(round_even(ratio, 0) * 100 AS BIGINT) AS VARCHAR) || '%' END
         AS ratio_pct_text
FROM o, r
"""

ORACLES = {
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "rating_domain": RATING_DOMAIN_SQL,
    "top_production_years": TOP_PRODUCTION_YEARS_SQL,
    "ratings_by_production_year": RATINGS_BY_PRODUCTION_YEAR_SQL,
    "ratings_by_year": RATINGS_BY_YEAR_SQL,
    "yearly_volume_ratio": YEARLY_VOLUME_RATIO_SQL,
    "yearly_volume_trend": YEARLY_VOLUME_TREND_SQL,
    "rating_moments": RATING_MOMENTS_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "movie_popularity_distribution": MOVIE_POPULARITY_DISTRIBUTION_SQL,
    "rating_year_histogram": RATING_YEAR_HISTOGRAM_SQL,
    "most_rated_movies": MOST_RATED_MOVIES_SQL,
    "movie_count_frequencies": MOVIE_COUNT_FREQUENCIES_SQL,
    "best_and_worst_movies": BEST_AND_WORST_MOVIES_SQL,
    "best_and_worst_supported": BEST_AND_WORST_SUPPORTED_SQL,
    "most_active_users": MOST_ACTIVE_USERS_SQL,
    "user_count_frequencies": USER_COUNT_FREQUENCIES_SQL,
    "user_mean_moments": USER_MEAN_MOMENTS_SQL,
    "movie_production_years": MOVIE_PRODUCTION_YEARS_SQL,
    "head_titles": HEAD_TITLES_SQL,
    "movie_stats": MOVIE_STATS_SQL,
    "user_stats": USER_STATS_SQL,
    "time_since_first_rating": TIME_SINCE_FIRST_RATING_SQL,
    "formatted_overview": FORMATTED_OVERVIEW_SQL,
}
