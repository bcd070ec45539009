"""Daily activity: how many users rate on a day, in a week and in a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import epoch_day
from reelstat.operators.bitmaps import count_trailing, id_bitmaps
from reelstat.plans.common import load
from reelstat.session import saved

LAST_TS = 253402300799  # the end of the year 9999; later values are not epoch seconds
SPANS = [1, 7, 30]


def daily_users(ratings: DataFrame) -> DataFrame:
    """Bitmaps of the users with ratings on each UTC day, for ``activity_from``."""
    rows = ratings.where(F.col("ts").between(0, LAST_TS)).select(epoch_day("ts").cast("int").alias("day"), "user_id")
    return id_bitmaps(rows, "day", "user_id")


def activity_from(daily: DataFrame) -> DataFrame:
    """Distinct users of each day, of the 7 and of the 30 days up to it, from daily bitmaps; days without users have no row."""
    return count_trailing(daily, "day", {f"users_{days}": days for days in SPANS})


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per day, week and month, and each day's new users; rows without a rating count as activity."""
    ratings, _ = load(spark, data_dir)
    first = ratings.where(F.col("ts").between(0, LAST_TS)).groupBy("user_id").agg(F.min("ts").alias("ts"))
    new = first.groupBy(epoch_day("ts").cast("int").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
    days = activity_from(saved(daily_users(ratings), "daily-users")).join(new, "day", "left")
    return days.select(F.date_from_unix_date("day").alias("day"), *[f"users_{d}" for d in SPANS],
                       F.coalesce("new_users", F.lit(0).cast("long")).alias("new_users"))
