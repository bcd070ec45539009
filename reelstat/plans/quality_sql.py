"""DuckDB expected-result SQL for the data-quality jobs."""

RATINGS_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))
           AS rating_off_grid,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE ts IS NOT NULL AND (ts < 788918400 OR ts >= 1262304000)) AS ts_outside_1995_2009
  FROM ratings),
rc AS (SELECT coalesce(sum(k - 1), 0) AS n FROM (SELECT count(*) AS k FROM ratings GROUP BY user_id, movie_id, rating, ts)),
rp AS (SELECT coalesce(sum(k - 1), 0) AS n FROM (SELECT count(*) AS k FROM ratings GROUP BY user_id, movie_id)),
um AS (SELECT count(*) AS n FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies))
SELECT 'rows' AS check_name, CAST(rows AS BIGINT) AS n_rows FROM c
UNION ALL SELECT 'null_rating', null_rating FROM c
UNION ALL SELECT 'rating_off_grid', rating_off_grid FROM c
UNION ALL SELECT 'null_ts', null_ts FROM c
UNION ALL SELECT 'ts_outside_1995_2009', ts_outside_1995_2009 FROM c
UNION ALL SELECT 'repeated_content', CAST(n AS BIGINT) FROM rc
UNION ALL SELECT 'repeated_pair', CAST(n AS BIGINT) FROM rp
UNION ALL SELECT 'unknown_movie', n FROM um
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT min(row_id) AS row_id, user_id, movie_id, rating, ts FROM ratings GROUP BY user_id, movie_id, rating, ts
"""

UNKNOWN_MOVIE_IDS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(row_id) AS first_row_id
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

DENORMALISE_RATINGS_SQL = """
SELECT row_id, user_id, movie_id, rating, ts, title, genres FROM ratings LEFT JOIN movies USING (movie_id)
"""

ORACLES = {
    "ratings_quality_report": RATINGS_QUALITY_REPORT_SQL,
    "dedupe_redeliveries": DEDUPE_REDELIVERIES_SQL,
    "unknown_movie_ids": UNKNOWN_MOVIE_IDS_SQL,
    "denormalise_ratings": DENORMALISE_RATINGS_SQL,
}
