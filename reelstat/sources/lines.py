"""Parsing and validation of raw ``::``-delimited text drops.

Rating lines are meant as ``user::movie::rating::ts`` and catalogue lines as
``id::title::genres``. Both arrive dirty (byte-order marks, carriage returns, headers, wrong
delimiters, junk). Every line is classified once with column expressions, so parsing runs in
whole-stage codegen and valid rows and quarantined lines are two filters of one projection:
together they cover the input exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import RATING_GRID, title_year

BOM = "﻿"
DELIMITER = "::"


def clean_line(line) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.when(c.startswith(BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _digits(c: Column) -> Column:
    return c.rlike("\\A[0-9]+\\z")


def _positive_long(c: Column) -> Column:
    """Digits whose value is 1..9223372036854775807 (null when not)."""
    v = c.try_cast("bigint")
    return F.when(_digits(c) & (v > 0), v)


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines with parsed fields and ``reason`` (null for a valid line).

    Reasons, first that applies: blank, field_count, bad_number, rating_domain, ts_after_file.
    """
    cleaned = clean_line("line")
    parts = F.split(cleaned, DELIMITER, -1)
    f = [F.trim(F.get(parts, i)) for i in range(4)]
    user, movie = _positive_long(f[0]), _positive_long(f[1])
    rating_ok = f[2].rlike("\\A[0-9]+([.][0-9]+)?\\z")
    rating = F.when(rating_ok, f[2].try_cast("double"))
    ts = F.when(_digits(f[3]), f[3].try_cast("bigint"))
    file_seconds = F.unix_seconds(F.col("file_time"))
    reason = (F.when(F.trim(cleaned) == "", F.lit("blank"))
              .when(F.size(parts) != 4, F.lit("field_count"))
              .when(user.isNull() | movie.isNull() | ~_digits(f[3]) | ~rating_ok, F.lit("bad_number"))
              .when(~rating.isin(*RATING_GRID), F.lit("rating_domain"))
              .when(ts.isNull() | (ts > file_seconds), F.lit("ts_after_file")))
    return lines.select("file", "line_no", "line", "file_time",
                        user.alias("user_id"), movie.alias("movie_id"), rating.alias("rating"),
                        ts.alias("ts"), reason.alias("reason"))


def valid_rating_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", "user_id", "movie_id", "rating", "ts")


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines split into at most three fields, with ``reason`` (null when valid).

    The third field keeps the rest of the line, further ``::`` included; missing fields are
    ''. Reasons, first that applies: blank, bad_id, no_title. Text is kept as written.
    """
    cleaned = clean_line("line")
    parts = F.split(cleaned, DELIMITER, 3)
    field = [F.coalesce(F.get(parts, i), F.lit("")) for i in range(3)]
    movie = _positive_long(F.trim(field[0]))
    reason = (F.when(F.trim(cleaned) == "", F.lit("blank"))
              .when(movie.isNull(), F.lit("bad_id"))
              .when(field[1] == "", F.lit("no_title")))
    return lines.select("file", "line_no", "line", movie.alias("movie_id"), field[1].alias("title"),
                        field[2].alias("genres"), reason.alias("reason"))


def valid_movie_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", "movie_id", "title", "genres", title_year("title").alias("prod_year"))
