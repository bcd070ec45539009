"""DuckDB expected-result SQL for parsing and validating the raw text drops."""

from reelstat.plans.model_sql import score_rating_drops_sql

# Rating lines: clean, split on '::', trim spaces, parse, classify.
RATING_LINES_CLASSIFIED = r"""
WITH c AS (
  SELECT file, line_no, line, file_time,
         CASE WHEN suffix(l1, chr(13)) THEN l1[1:length(l1) - 1] ELSE l1 END AS cl
  FROM (SELECT *, CASE WHEN prefix(line, chr(65279)) THEN line[2:] ELSE line END AS l1 FROM rating_lines)),
p AS (SELECT *, string_split(cl, '::') AS f FROM c),
t AS (SELECT *, trim(f[1]) AS a, trim(f[2]) AS b, trim(f[3]) AS r, trim(f[4]) AS s FROM p),
v AS (SELECT *,
        CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS uid,
        CASE WHEN regexp_full_match(b, '[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS mid,
        CASE WHEN regexp_full_match(r, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(r AS DOUBLE) END AS rv,
        CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS tsv
      FROM t)
SELECT file, line_no, line, uid AS user_id, mid AS movie_id, rv AS rating, tsv AS ts, file_time,
  CASE WHEN trim(cl) = '' THEN 'blank'
       WHEN len(f) <> 4 THEN 'field_count'
       WHEN uid IS NULL OR uid <= 0 OR mid IS NULL OR mid <= 0 OR NOT regexp_full_match(s, '[0-9]+')
            OR NOT regexp_full_match(r, '[0-9]+([.][0-9]+)?') THEN 'bad_number'
       WHEN rv NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'rating_domain'
       WHEN tsv IS NULL OR tsv > epoch(file_time) THEN 'ts_after_file'
  END AS reason
FROM v
"""

INGEST_RATING_LINES_SQL = f"""
SELECT file, line_no, user_id, movie_id, rating, ts FROM ({RATING_LINES_CLASSIFIED}) WHERE reason IS NULL
"""

QUARANTINE_RATING_LINES_SQL = f"""
SELECT file, line_no, line, reason FROM ({RATING_LINES_CLASSIFIED}) WHERE reason IS NOT NULL
"""

LATE_RATING_LINES_SQL = f"""
SELECT * FROM (SELECT file, line_no, user_id, movie_id, ts, (epoch(file_time) - ts) / 86400.0 AS lag_days
               FROM ({RATING_LINES_CLASSIFIED}) WHERE reason IS NULL)
WHERE lag_days > 30
"""

# Catalogue lines: at most three fields, the third keeps the rest of the line.
MOVIE_LINES_CLASSIFIED = r"""
WITH c AS (
  SELECT file, line_no, line,
         CASE WHEN suffix(l1, chr(13)) THEN l1[1:length(l1) - 1] ELSE l1 END AS cl
  FROM (SELECT *, CASE WHEN prefix(line, chr(65279)) THEN line[2:] ELSE line END AS l1 FROM movie_lines)),
p AS (SELECT *, strpos(cl, '::') AS d1 FROM c),
q AS (SELECT *, CASE WHEN d1 > 0 THEN cl[1:d1 - 1] ELSE cl END AS f1,
               CASE WHEN d1 > 0 THEN cl[d1 + 2:] END AS rest FROM p),
r AS (SELECT *, strpos(rest, '::') AS d2 FROM q),
s AS (SELECT *, coalesce(CASE WHEN d2 > 0 THEN rest[1:d2 - 1] ELSE rest END, '') AS title,
               coalesce(CASE WHEN d2 > 0 THEN rest[d2 + 2:] END, '') AS genres,
               CASE WHEN regexp_full_match(trim(f1), '[0-9]+') THEN TRY_CAST(trim(f1) AS BIGINT) END AS mid FROM r)
SELECT file, line_no, line, mid AS movie_id, title, genres,
  CASE WHEN trim(cl) = '' THEN 'blank'
       WHEN mid IS NULL OR mid <= 0 THEN 'bad_id'
       WHEN title = '' THEN 'no_title' END AS reason
FROM s
"""

PROD_YEAR = ("CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}') "
             "THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END")

INGEST_MOVIE_LINES_SQL = f"""
SELECT file, line_no, movie_id, title, genres, {PROD_YEAR} AS prod_year
FROM ({MOVIE_LINES_CLASSIFIED}) WHERE reason IS NULL
"""

QUARANTINE_MOVIE_LINES_SQL = f"""
SELECT file, line_no, line, reason FROM ({MOVIE_LINES_CLASSIFIED}) WHERE reason IS NOT NULL
"""

MERGE_MOVIE_CATALOG_SQL = f"""
WITH u AS (SELECT movie_id, title, genres, file,
                  row_number() OVER (PARTITION BY movie_id ORDER BY file DESC, line_no DESC) AS k
           FROM ({INGEST_MOVIE_LINES_SQL})),
last AS (SELECT * FROM u WHERE k = 1)
SELECT coalesce(last.movie_id, m.movie_id) AS movie_id,
       CASE WHEN last.movie_id IS NOT NULL THEN last.title ELSE m.title END AS title,
       CASE WHEN last.movie_id IS NOT NULL THEN last.genres ELSE m.genres END AS genres,
       coalesce(last.file, 'base') AS source
FROM movies m FULL OUTER JOIN last ON m.movie_id = last.movie_id
"""

UNKNOWN_MOVIES_IN_DROPS_SQL = f"""
SELECT file, line_no, user_id, movie_id, rating, ts FROM ({INGEST_RATING_LINES_SQL})
WHERE movie_id NOT IN (SELECT movie_id FROM ({MERGE_MOVIE_CATALOG_SQL}))
"""

APPEND_RATING_DROPS_SQL = f"""
SELECT 'ratings' AS source, row_id AS ref, user_id, movie_id, rating, ts FROM ratings
UNION ALL
SELECT file, line_no, user_id, movie_id, rating, ts FROM ({INGEST_RATING_LINES_SQL})
"""

SCORE_RATING_DROPS_SQL = score_rating_drops_sql(INGEST_RATING_LINES_SQL)

ORACLES = {
    "score_rating_drops": SCORE_RATING_DROPS_SQL,
    "ingest_rating_lines": INGEST_RATING_LINES_SQL,
    "quarantine_rating_lines": QUARANTINE_RATING_LINES_SQL,
    "late_rating_lines": LATE_RATING_LINES_SQL,
    "ingest_movie_lines": INGEST_MOVIE_LINES_SQL,
    "quarantine_movie_lines": QUARANTINE_MOVIE_LINES_SQL,
    "merge_movie_catalog": MERGE_MOVIE_CATALOG_SQL,
    "unknown_movies_in_drops": UNKNOWN_MOVIES_IN_DROPS_SQL,
    "append_rating_drops": APPEND_RATING_DROPS_SQL,
}
