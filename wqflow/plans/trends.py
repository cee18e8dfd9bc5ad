"""Seasonal trend jobs over the daily value matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wqflow.operators import matrices as mx
from wqflow.operators import trends as tr
from wqflow.sources import tables as T
from wqflow.sources.sinks import publish, report, store


def daily_values(spark: SparkSession, data_dir: str, quantile: float = 0.7) -> DataFrame:
    """The daily value matrix (long) from the portal results."""
    return mx.pivot_values_flags(T.read_table(spark, data_dir, "wqp_results"), quantile)


def trend_frame(spark: SparkSession, data_dir: str, periods=tr.DEFAULT_PERIODS) -> DataFrame:
    """The trend table plan (without writing)."""
    return tr.trend_analysis(daily_values(spark, data_dir), periods)


def monthly_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series: the earliest value of each calendar month and the series' month count."""
    m = tr.monthly_first(daily_values(spark, data_dir))
    return m.select("site_id", "analysis_name", "year", "month", "value", F.col("n_months").cast("long"))


def _period_monthly(spark, data_dir, start, end):
    return tr.period_monthly(daily_values(spark, data_dir), ((start, end),))


def seasonal_sen_slope(spark: SparkSession, data_dir: str, start: int = 1978, end: int = 2017) -> DataFrame:
    """Seasonal Sen slope of each monthly series in a period."""
    keys = ["site_id", "analysis_name", "start_yr", "end_yr"]
    return tr.seasonal_sen_slope(_period_monthly(spark, data_dir, start, end), keys).select(
        *keys, "sen_slope", "n_pairs")


def seasonal_mann_kendall(spark: SparkSession, data_dir: str, start: int = 1978, end: int = 2017) -> DataFrame:
    """Seasonal Kendall test of each monthly series in a period."""
    keys = ["site_id", "analysis_name", "start_yr", "end_yr"]
    return tr.seasonal_mann_kendall(_period_monthly(spark, data_dir, start, end), keys).select(
        *keys, "mk_s", "mk_var", "mk_z", "mk_p")


def trend_analysis(spark: SparkSession, data_dir: str, periods=tr.DEFAULT_PERIODS) -> DataFrame:
    """Seasonal slope, p-value and month count for every site, analysis and period; stored."""
    out = publish(spark, trend_frame(spark, data_dir, periods), "trends")
    report("trend_analysis", {"rows": out.count()})
    return out


def trending_parameters(spark: SparkSession, data_dir: str, min_n: int = 50, alpha: float = 0.05) -> DataFrame:
    """Analyses with some long series and some significant series."""
    return tr.trending_parameters(trend_frame(spark, data_dir), min_n, alpha)


def max_sen_trend(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Largest absolute significant seasonal slope per analysis."""
    return tr.max_sen_trend(trend_frame(spark, data_dir), alpha)


def classify_sen_trends(spark: SparkSession, data_dir: str, alpha: float = 0.15, alpha2: float = 0.3) -> DataFrame:
    """Significance tier and direction of each seasonal trend."""
    return tr.classify_sen_trends(trend_frame(spark, data_dir), alpha, alpha2)


def select_trend_results(spark: SparkSession, data_dir: str, start: int = 2008, end: int = 2017,
                         parameter: str | None = None, min_n: int | None = None) -> DataFrame:
    """Trend rows of one exact period (and optionally one analysis)."""
    return tr.select_trend_results(trend_frame(spark, data_dir), start, end, parameter, min_n)


def concentration_change(spark: SparkSession, data_dir: str, alpha: float | None = None) -> DataFrame:
    """Seasonal slope as the total change between the first and last sampled day of each period."""
    values = store(spark, daily_values(spark, data_dir), "daily_values")
    return tr.concentration_change(tr.trend_analysis(values), values, alpha=alpha)


def compare_trend_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the seasonal trend test and the load model agree on the direction of a station's concentrations."""
    return tr.compare_methods(trend_frame(spark, data_dir), *(T.read_table(spark, data_dir, name) for name in (
        "model_estimates", "sites", "crosswalk")))


def joint_trend_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration changes of the load model and the seasonal test on one scale per parameter."""
    values = store(spark, daily_values(spark, data_dir), "daily_values")
    trends = store(spark, tr.trend_analysis(values), "trend_statistics")
    return tr.joint_scale(trends, tr.concentration_change(trends, values), T.read_table(spark, data_dir, "model_estimates"),
                          T.read_table(spark, data_dir, "crosswalk"))
