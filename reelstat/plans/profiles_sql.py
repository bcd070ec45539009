"""DuckDB expected-result SQL for the column and split profiles."""

_PROFILE_COLUMN = """
SELECT '{c}' AS column_name, '{t}' AS spark_type, count({c}) AS n_non_null, count(*) - count({c}) AS n_null,
       count(DISTINCT {c}) AS n_distinct, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean,
       quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max
FROM ratings
"""

# Spark type names of the rating log's columns.
RATING_COLUMN_TYPES = [("row_id", "long"), ("user_id", "long"), ("movie_id", "long"), ("rating", "double"),
                       ("ts", "long")]

PROFILE_RATINGS_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_PROFILE_COLUMN.format(c=c, t=t)})" for c, t in RATING_COLUMN_TYPES)

ORACLES = {
    "profile_ratings_columns": PROFILE_RATINGS_COLUMNS_SQL,
}
