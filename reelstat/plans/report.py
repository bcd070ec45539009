"""The whole exploratory job: every descriptive table of the ratings, written to one folder."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import drift, exploration, genres, profiles, quality
from reelstat.session import scratch_dir, written_once

TABLES_AT_ONCE = 4

REPORT_TABLES = {
    "dataset_overview": exploration.dataset_overview,
    "formatted_overview": exploration.formatted_overview,
    "rating_domain": exploration.rating_domain,
    "top_production_years": exploration.top_production_years,
    "ratings_by_production_year": exploration.ratings_by_production_year,
    "ratings_by_year": exploration.ratings_by_year,
    "rating_year_histogram": exploration.rating_year_histogram,
    "yearly_volume_ratio": exploration.yearly_volume_ratio,
    "yearly_volume_trend": exploration.yearly_volume_trend,
    "rating_moments": exploration.rating_moments,
    "rating_distribution": exploration.rating_distribution,
    "movie_popularity_distribution": exploration.movie_popularity_distribution,
    "most_rated_movies": exploration.most_rated_movies,
    "movie_count_frequencies": exploration.movie_count_frequencies,
    "best_and_worst_movies": exploration.best_and_worst_movies,
    "best_and_worst_supported": exploration.best_and_worst_supported,
    "most_active_users": exploration.most_active_users,
    "user_count_frequencies": exploration.user_count_frequencies,
    "user_mean_distribution": exploration.user_mean_distribution,
    "user_mean_moments": exploration.user_mean_moments,
    "movie_production_years": exploration.movie_production_years,
    "movie_stats": exploration.movie_stats,
    "user_stats": exploration.user_stats,
    "time_since_first_rating": exploration.time_since_first_rating,
    "user_rating_drift": drift.user_rating_drift,
    "head_titles": exploration.head_titles,
    "genre_vocabulary": genres.genre_vocabulary,
    "genre_stats": genres.genre_stats,
    "genre_stats_substring": genres.genre_stats_substring,
    "genre_label_matches": genres.genre_label_matches,
    "genre_popularity_curve": genres.genre_popularity_curve,
    "genre_boxplot": genres.genre_boxplot,
    "profile_ratings_columns": profiles.profile_ratings_columns,
    "ratings_quality_report": quality.ratings_quality_report,
}


def write_report(spark: SparkSession, data_dir: str, report_dir: str) -> DataFrame:
    """Write each descriptive table as Parquet below ``report_dir/<name>`` and return a
    manifest (table, n_rows, path). Tables already written by an earlier run are kept.

    Several tables are made at a time, since each has short steps that leave most of a cluster idle.
    """
    def write(name: str) -> tuple[str, int, str]:
        path = os.path.join(report_dir, name)
        return name, written_once(spark, path, lambda: REPORT_TABLES[name](spark, data_dir)).count(), path

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        manifest = list(pool.map(inheritable_thread_target(spark)(write), REPORT_TABLES))
    return spark.createDataFrame(manifest, "table string, n_rows bigint, path string")


def exploration_report_run(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Run the whole exploration and return the manifest of written tables."""
    return write_report(spark, data_dir, report_dir or scratch_dir(spark, "exploration-report"))
