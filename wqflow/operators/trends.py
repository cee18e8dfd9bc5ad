"""Seasonal trend statistics over monthly series, and the summaries built on them.

A series is one site and analysis.  Daily values are thinned to the first value
of each calendar month, so a series over Y years has at most 12*Y monthly values
and at most 6*Y*(Y-1) within-month pairs: the work held per series is bounded by
the period length, not by the data volume, and total work is linear in the number
of series.  Pairs are formed inside each (series, month) with array functions
rather than by a self-join.  The seasonal Kendall test and Sen slope follow
Hirsch, Slack and Smith (1982) and Sen (1968).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wqflow.functions.names import analysis_name
from wqflow.functions.values import erfc, five_digit_code, sign_int
from wqflow.sources.tables import STATION_PREFIX

SERIES = ("site_id", "analysis_name")
PERIOD = ("start_yr", "end_yr")
DEFAULT_PERIODS = ((1978, 2017), (2008, 2017))


def period_rows(df: DataFrame, periods=DEFAULT_PERIODS, date: str = "sample_date") -> DataFrame:
    """One copy of each row per trend period (water years start..end) that contains its date."""
    d = F.col(date)
    candidates = F.array(*[
        F.when(d.between(F.make_date(F.lit(s - 1), F.lit(10), F.lit(1)), F.make_date(F.lit(e), F.lit(9), F.lit(30))),
               F.struct(F.lit(s).alias("start_yr"), F.lit(e).alias("end_yr")))
        for s, e in periods])
    return (df.withColumn("__p", F.explode(F.filter(candidates, lambda x: x.isNotNull())))
            .withColumns({"start_yr": F.col("__p.start_yr"), "end_yr": F.col("__p.end_yr")}).drop("__p"))


def monthly_first(values: DataFrame, series=SERIES, extra_keys=(), date: str = "sample_date",
                  value: str = "value") -> DataFrame:
    """The earliest non-missing value of each calendar month per series, and the series' month count."""
    keys = list(series) + list(extra_keys)
    monthly = (values.filter(F.col(value).isNotNull())
               .groupBy(*keys, F.year(date).alias("year"), F.month(date).alias("month"))
               .agg(F.min_by(value, date).alias("value")))
    return monthly.withColumn("n_months", F.count("*").over(Window.partitionBy(*keys)))


def seasonal_statistics(monthly: DataFrame, keys) -> DataFrame:
    """Sen slope, Kendall S, variance, z, p and month count per series, in two aggregations.

    Each (series, calendar month) has at most one value per year, so its values
    are collected (at most Y of them) and the within-month pairs, their slopes and
    signs, and the tie groups are formed with array functions -- no self-join.
    The series' slopes (at most 12 * Y * (Y - 1) / 2, bounded by the period length)
    are formed last, from the values gathered per series, and sorted once for the
    exact median, so only values are moved and grouped.  The monthly series is read once.
    """
    keys = list(keys)
    per_month = monthly.groupBy(*keys, "month").agg(
        F.array_sort(F.collect_list(F.struct("year", "value"))).alias("pts"))

    def month_slopes(pts):
        return F.flatten(F.transform(pts, lambda p: F.transform(
            F.filter(pts, lambda q: q["year"] > p["year"]),
            lambda q: (q["value"] - p["value"]) / (q["year"] - p["year"]))))

    vals = F.transform("pts", lambda p: p["value"])
    n = F.size("pts").cast("double")

    def tie_term(acc, v):
        t = F.size(F.filter(vals, lambda x: x == v)).cast("double")
        return acc + t * (t - 1) * (t * 2 + 5)

    ties = F.aggregate(F.array_distinct(vals), F.lit(0.0), tie_term)
    month_rows = per_month.select(
        *keys, "pts", F.size("pts").alias("m"),
        ((n * (n - 1) * (n * 2 + 5) - ties) / 18.0).alias("v"),
        F.array_max(F.transform(vals, lambda x: F.abs(x))).alias("a"))
    series = month_rows.groupBy(*keys).agg(
        F.collect_list("pts").alias("__months"), F.sum("v").alias("mk_var"),
        F.sum("m").cast("long").alias("n_months"), F.max("a").alias("max_abs_value"))
    series = series.withColumn("__sl", F.array_sort(F.flatten(F.transform("__months", month_slopes))))
    series = series.withColumn(
        "mk_s", F.aggregate("__sl", F.lit(0).cast("long"), lambda acc, x: acc + F.signum(x).cast("long")))
    k = F.size("__sl")
    lo = F.element_at("__sl", ((k + 1) / 2).cast("int"))
    hi = F.element_at("__sl", (k / 2 + 1).cast("int"))
    median = F.when(k == 0, F.lit(None).cast("double")).when(k % 2 == 1, lo).otherwise(lo * 0.5 + hi * 0.5)
    out = series.select(*keys, median.alias("sen_slope"), k.cast("long").alias("n_pairs"), "mk_s", "mk_var",
                        "n_months", "max_abs_value")
    z = F.when(F.col("mk_var") > 0, (F.col("mk_s") - F.signum("mk_s")) / F.sqrt("mk_var"))
    out = out.withColumn("mk_z", z)
    return out.withColumn("mk_p", F.when(F.col("mk_z").isNotNull(), erfc(F.abs("mk_z") / math.sqrt(2.0))))


def seasonal_sen_slope(monthly: DataFrame, keys) -> DataFrame:
    """Median within-month slope per series (exact; mean of the two middle slopes for even counts)."""
    return seasonal_statistics(monthly, keys).select(*keys, "sen_slope", "n_pairs")


def seasonal_mann_kendall(monthly: DataFrame, keys) -> DataFrame:
    """Seasonal Kendall S, its tie-corrected variance, z with continuity correction, two-sided p."""
    return seasonal_statistics(monthly, keys).select(*keys, "mk_s", "mk_var", "mk_z", "mk_p")


def period_monthly(values: DataFrame, periods=DEFAULT_PERIODS, series=SERIES) -> DataFrame:
    """Monthly series per trend period.

    Periods consist of whole months, so values are thinned to months once for all periods.  A series has few months and
    is kept together then: its periods and statistics need no further shuffle.
    """
    months = monthly_first(values, series).drop("n_months").repartition(*series)
    rows = period_rows(months.withColumn("__start", F.make_date("year", "month", F.lit(1))), periods, "__start").drop("__start")
    return rows.withColumn("n_months", F.count("*").over(Window.partitionBy(*series, *PERIOD)))


def trend_analysis(values: DataFrame, periods=DEFAULT_PERIODS, series=SERIES) -> DataFrame:
    """Seasonal slope, Kendall statistics and month count per series and trend period.

    A series whose monthly values are all zero keeps its count but gets NULL statistics.
    """
    keys = list(series) + list(PERIOD)
    out = seasonal_statistics(period_monthly(values, periods, series), keys)
    zero = F.col("max_abs_value") == 0
    stats = {c: F.when(~zero, F.col(c)) for c in ("sen_slope", "mk_s", "mk_z", "mk_p")}
    return (out.withColumns(stats)
            .select(F.col(series[0]).alias("site"), F.col(series[1]).alias("parameter"), "start_yr", "end_yr",
                    "sen_slope", "mk_s", "mk_z", "mk_p", F.col("n_months").cast("long")))


def classify_sen_trends(trends: DataFrame, alpha: float = 0.15, alpha2: float | None = 0.3,
                        min_months: int = 50) -> DataFrame:
    """Significance tier (1: p <= alpha, 2: alpha < p <= alpha2) and direction of each trend."""
    p = F.col("mk_p")
    tier = F.when(F.col("n_months") <= min_months, 0).when(p <= alpha, 1)
    if alpha2 is not None:
        tier = tier.when((p > alpha) & (p <= alpha2), 2)
    tier = F.coalesce(tier.otherwise(0), F.lit(0))
    direction = F.when(tier > 0, F.coalesce(sign_int("sen_slope"), F.lit(0))).otherwise(0)
    return trends.select("site", "parameter", "start_yr", "end_yr",
                         tier.cast("int").alias("tier"), direction.cast("int").alias("direction"))


def max_sen_trend(trends: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Largest absolute slope among significant trends, per analysis."""
    return (trends.filter(F.col("mk_p") <= alpha).groupBy("parameter")
            .agg(F.max(F.abs("sen_slope")).alias("max_abs_slope")))


def trending_parameters(trends: DataFrame, min_n: int = 50, alpha: float = 0.05) -> DataFrame:
    """Analyses with some long-enough series and some significant series (not necessarily the same)."""
    return (trends.groupBy("parameter")
            .agg(F.bool_or(F.coalesce(F.col("n_months") > min_n, F.lit(False))).alias("__long"),
                 F.bool_or(F.coalesce(F.col("mk_p") <= alpha, F.lit(False))).alias("__sig"))
            .filter(F.col("__long") & F.col("__sig")).select("parameter"))


def select_trend_results(trends: DataFrame, start: int = 2008, end: int = 2017, parameter: str | None = None,
                         min_n: int | None = None) -> DataFrame:
    """Trend rows of one exact period (and optionally one analysis).  ``min_n`` has no effect."""
    out = trends.filter((F.col("start_yr") == start) & (F.col("end_yr") == end))
    if parameter is not None:
        out = out.filter(F.col("parameter") == parameter)
    return out.select("site", "parameter", "start_yr", "end_yr", "sen_slope", "mk_p", "n_months")


def concentration_change(trends: DataFrame, values: DataFrame, periods=DEFAULT_PERIODS,
                         alpha: float | None = None) -> DataFrame:
    """Seasonal slope times the years between the first and last sampled day of the period."""
    span = (period_rows(values.filter(F.col("value").isNotNull()), periods)
            .groupBy(F.col("site_id").alias("site"), F.col("analysis_name").alias("parameter"), *PERIOD)
            .agg(F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"),
                 F.count("sample_date").alias("n_days")))
    t = trends if alpha is None else trends.filter(F.col("mk_p") <= alpha)
    out = t.join(span, ["site", "parameter", "start_yr", "end_yr"], "inner")
    return out.select("site", "parameter", "start_yr", "end_yr", "first_date", "last_date", "n_days",
                      (F.col("sen_slope") * F.datediff("last_date", "first_date") / 365.25).alias("change"))


def analysis_codes(crosswalk: DataFrame) -> DataFrame:
    """Which five-digit codes an analysis name stands for: ``parameter``, ``parameter_cd``."""
    return crosswalk.select(analysis_name("characteristic_name", "sample_fraction").alias("parameter"),
                            five_digit_code("parm_cd").alias("parameter_cd")).distinct()


def _likely(column: str, least: float):
    return F.coalesce(F.col(column) > least, F.lit(False))


def compare_methods(trends: DataFrame, estimates: DataFrame, sites: DataFrame, crosswalk: DataFrame, alpha: float = 0.15,
                    least: float = 0.85, prefix: str = STATION_PREFIX) -> DataFrame:
    """Directions of the seasonal test and of the load model where both judge a station's analysis in a period.

    A seasonal trend has a direction if its p-value is at most ``alpha``, a model trend if exactly one direction has a
    likelihood over ``least``.  Station and gage are linked by the registry, analysis and code by the crosswalk.
    """
    seasonal = classify_sen_trends(trends, alpha).withColumn("seasonal", F.when(F.col("tier") == 1, F.col("direction")).otherwise(0))
    gages = sites.select(F.concat(F.lit(prefix), "station_code").alias("site"), F.col("usgs_gage").alias("site_no"))
    model = estimates.select("site_no", "parameter_cd", F.col("yr_start").alias("start_yr"), F.col("yr_end").alias("end_yr"),
                             (_likely("likecup", least).cast("int") - _likely("likecdown", least).cast("int")).alias("model"))
    pairs = seasonal.join(gages, "site").join(analysis_codes(crosswalk), "parameter").join(
        model, ["site_no", "parameter_cd", "start_yr", "end_yr"])
    s, m = F.col("seasonal"), F.col("model")
    verdict = (F.when((s == 0) & (m == 0), "none").when(m == 0, "seasonal only").when(s == 0, "model only")
               .when(s == m, "agree").otherwise("oppose"))
    return pairs.select("site", "parameter", "parameter_cd", "start_yr", "end_yr", "seasonal", "model", verdict.alias("verdict"))


def joint_scale(trends: DataFrame, changes: DataFrame, estimates: DataFrame, crosswalk: DataFrame, alpha: float = 0.15,
                least: float = 0.85) -> DataFrame:
    """Concentration changes of both methods, each over the largest significant one of its parameter.

    ``changes`` are those of ``concentration_change``.  A change is 0 on the scale if its parameter has no significant
    change other than 0.
    """
    model = estimates.select(
        F.lit("model").alias("source"), F.col("site_no").alias("site"), F.lit("").alias("parameter"), "parameter_cd",
        F.col("yr_start").alias("start_yr"), F.col("yr_end").alias("end_yr"), F.col("estc").alias("change"),
        (_likely("likecup", least) | _likely("likecdown", least)).alias("significant"))
    key = ["site", "parameter", *PERIOD]
    seasonal = changes.join(trends.select(*key, "mk_p"), key).join(analysis_codes(crosswalk), "parameter").select(
        F.lit("seasonal").alias("source"), "site", "parameter", "parameter_cd", *PERIOD, "change",
        F.coalesce(F.col("mk_p") <= alpha, F.lit(False)).alias("significant"))
    both = model.unionByName(seasonal)
    largest = F.max(F.when(F.col("significant"), F.abs("change"))).over(Window.partitionBy("parameter_cd"))
    scaled = F.when(F.col("change").isNotNull(), F.coalesce(F.try_divide("change", largest), F.lit(0.0)))
    return both.withColumn("scaled", scaled)
