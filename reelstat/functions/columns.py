"""Column expressions for titles, genres, ratings and epoch-second times.

Calendar fields are derived from epoch seconds by integer arithmetic, so results are UTC
whatever the session time zone is, and far-off values (millisecond stamps, zero) still map
to a calendar year instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# The half-star rating grid: 0.5, 1.0, ..., 5.0.
RATING_GRID = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Genre labels are separated by a pipe; as a regular expression it needs a class.
GENRE_SEPARATOR = "[|]"

NO_GENRES = "(no genres listed)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_year(title) -> Column:
    """Production year: the four characters just before the title's last character.

    Null, without error, when the title is shorter than five characters or those four
    characters are not all ASCII digits (a trailing blank or ``(19xx)`` give null).
    """
    t = col(title)
    four = F.substring(t, -5, 4)
    return F.when((F.length(t) >= 5) & four.rlike("^[0-9]{4}$"), four.cast("int"))


DAYS_PER_CYCLE = 146_097  # of the Gregorian calendar


def epoch_day(ts) -> Column:
    """Whole UTC days since 1970-01-01 (floor division, so negative stamps work)."""
    return F.floor(col(ts) / SECONDS_PER_DAY)


def utc_date(ts) -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the session zone."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))


def utc_year(ts) -> Column:
    """UTC calendar year of an epoch-seconds column, however far off the value is.

    The calendar repeats every 146,097 days, or 400 years, so dates far away need no date type.
    """
    day = epoch_day(ts)
    year = F.year(F.date_from_unix_date(F.pmod(day, F.lit(DAYS_PER_CYCLE)).cast("int")))
    return (year + 400 * F.floor(day / DAYS_PER_CYCLE)).cast("int")


def on_rating_grid(rating) -> Column:
    """True when a rating is one of the half-star values 0.5 to 5.0."""
    return col(rating).isin(*RATING_GRID)


def genre_tokens(genres) -> Column:
    """The genres text split on '|' into labels, exactly as written ('' kept)."""
    return F.split(col(genres), GENRE_SEPARATOR, -1)


def hold_out_hash(seed: int, rep, key) -> Column:
    """Lower-case hex md5 of ``'<seed>:<rep>:<key>'``, the seeded order of a hold-out draw.

    ``rep`` is a number or a column. Hashing the row key makes the draw independent of row
    order and partitioning.
    """
    if isinstance(rep, int):
        return F.md5(F.concat(F.lit(f"{seed}:{rep}:"), col(key).cast("string")))
    return F.md5(F.concat(F.lit(f"{seed}:"), col(rep).cast("string"), F.lit(":"), col(key).cast("string")))


def elapsed_days(ts, first_ts) -> Column:
    """Fractional days between two epoch-second columns."""
    return (col(ts) - col(first_ts)) / F.lit(float(SECONDS_PER_DAY))


def literal_table(spark, rows: list[tuple], schema: str):
    """A small DataFrame built from literals inside the JVM (no Python workers needed).

    For bounded driver-side tables such as thresholds per stratum or one mean per draw.
    """
    from pyspark.sql.types import _parse_datatype_string

    fields = _parse_datatype_string(schema).fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
