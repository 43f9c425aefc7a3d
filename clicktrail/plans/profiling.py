"""Exploratory profile jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import graphs, profile
from clicktrail.plans.cleaning import clean_log
from clicktrail.sources.tables import read_log


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the raw log, tagged as views."""
    raw = read_log(spark, data_dir, "view_log").withColumn("event_type", F.lit("view"))
    return profile.log_summary(raw)


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.session_length_histogram(clean_log(spark, data_dir))


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.session_length_quantiles(clean_log(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_session_length_quantiles(clean_log(spark, data_dir))


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.item_counts(clean_log(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_items(profile.item_counts(clean_log(spark, data_dir)), 100)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_log(spark, data_dir, "view_log"))


def numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_distribution(clean_log(spark, data_dir), "timeframe", 20)


def anonymity_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.anonymity_cohorts(clean_log(spark, data_dir))


def sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sparsity(clean_log(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_activity(clean_log(spark, data_dir))


def popularity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views and shares of every item, for tracing which items moved a drift check."""
    return profile.popularity_by_day(clean_log(spark, data_dir))


def pareto_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pareto_concentration(profile.item_counts(clean_log(spark, data_dir)))


def repeat_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.repeat_run_sessions(clean_log(spark, data_dir))


def classify_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.classify_repeats(clean_log(spark, data_dir), 60.0)


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.orphan_items(clean_log(spark, data_dir), read_log(spark, data_dir, "products"))


def cold_start_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cold_start_ratio(clean_log(spark, data_dir), 14)


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.conversion_rates(read_log(spark, data_dir, "view_log"),
                                    read_log(spark, data_dir, "query_item_clicks"),
                                    read_log(spark, data_dir, "purchase_log"))


def session_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.session_nodes(clean_log(spark, data_dir, by_session=True))


def session_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.session_edges(clean_log(spark, data_dir, by_session=True))
