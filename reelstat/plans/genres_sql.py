"""DuckDB expected-result SQL for the genre analyses (labels are '|'-separated tokens)."""

RATED_IN_CATALOGUE = """
SELECT r.row_id, r.user_id, r.movie_id, r.rating, m.genres
FROM ratings r JOIN movies m USING (movie_id) WHERE r.rating IS NOT NULL
"""

# One row per (movie, distinct label).
MOVIE_LABELS = "SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies"

GENRE_VOCABULARY_SQL = f"""
SELECT genre, count(*) AS n_movies FROM ({MOVIE_LABELS})
WHERE movie_id IN (SELECT movie_id FROM ratings) GROUP BY genre
"""

GENRE_STATS_SQL = f"""
SELECT genre, count(*) AS n, avg(rating) AS avg_rating
FROM ({RATED_IN_CATALOGUE}) r JOIN ({MOVIE_LABELS}) l USING (movie_id) GROUP BY genre
"""

PATTERNS = f"SELECT genre AS label FROM ({GENRE_VOCABULARY_SQL}) WHERE genre <> ''"

GENRE_STATS_SUBSTRING_SQL = f"""
SELECT label AS genre, count(*) AS n, avg(rating) AS avg_rating
FROM ({RATED_IN_CATALOGUE}) r JOIN ({PATTERNS}) p ON regexp_matches(r.genres, p.label) GROUP BY label
"""

GENRE_LABEL_MATCHES_SQL = f"""
SELECT movie_id, label AS genre, regexp_matches(genres, label) AS by_pattern,
       list_contains(string_split(genres, '|'), label) AS by_token
FROM movies, ({PATTERNS}) p
WHERE regexp_matches(genres, label) OR list_contains(string_split(genres, '|'), label)
"""

EXPLODE_RATING_GENRES_SQL = f"""
SELECT row_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS pos, user_id, movie_id, rating,
       unnest(string_split(genres, '|')) AS genre
FROM ({RATED_IN_CATALOGUE})
"""

GENRE_BOXPLOT_SQL = f"""
WITH v AS (SELECT genre, rating FROM ({RATED_IN_CATALOGUE}) r JOIN ({MOVIE_LABELS}) l USING (movie_id)),
q AS (SELECT genre, count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
             quantile_cont(rating, 0.75) AS q3, avg(rating) AS mean FROM v GROUP BY genre),
w AS (SELECT genre,
             min(CASE WHEN rating >= q1 - 1.5 * (q3 - q1) THEN rating END) AS lower_whisker,
             max(CASE WHEN rating <= q3 + 1.5 * (q3 - q1) THEN rating END) AS upper_whisker,
             count(*) FILTER (WHERE rating < q1 - 1.5 * (q3 - q1) OR rating > q3 + 1.5 * (q3 - q1)) AS n_outliers
      FROM v JOIN q USING (genre) GROUP BY genre)
SELECT genre, CAST(row_number() OVER (ORDER BY mean, genre) AS INTEGER) AS mean_rank, n, q1, median, q3,
       lower_whisker, upper_whisker, n_outliers, mean,
       (SELECT avg(rating) FROM ratings WHERE rating IS NOT NULL) AS overall_mean
FROM q JOIN w USING (genre)
"""

ORACLES = {
    "genre_vocabulary": GENRE_VOCABULARY_SQL,
    "genre_stats": GENRE_STATS_SQL,
    "genre_stats_substring": GENRE_STATS_SUBSTRING_SQL,
    "genre_label_matches": GENRE_LABEL_MATCHES_SQL,
    "explode_rating_genres": EXPLODE_RATING_GENRES_SQL,
    "genre_boxplot": GENRE_BOXPLOT_SQL,
}
