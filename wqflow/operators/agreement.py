"""Judging data before it is used: fitness of series for the load model, and agreement between sources."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wqflow.operators.observations import LEGACY, PORTAL, USGS

#: A series is usable with more samples on days with flow than this, and a smaller censored share than this.
LEAST_SAMPLES, MOST_CENSORED = 50, 0.5

SOURCES = {PORTAL: "portal", USGS: "usgs", LEGACY: "archive"}


def assess_series(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Sample counts, censoring, sampling gaps and days without flow per ``gage`` and ``parm_cd`` of ``samples``.

    Days with flow are joined as runs of consecutive days, of which a gage has few, to count those within a series.
    """
    flow = series.where("q is not null and obs_date is not null").select(
        F.col("site_no").alias("gage"), F.col("obs_date").alias("sample_date")).distinct()
    by_date = Window.partitionBy("gage", "parm_cd").orderBy("sample_date")
    found = (samples.join(flow.withColumn("with_flow", F.lit(1)), ["gage", "sample_date"], "left")
             .withColumn("gap", F.date_diff("sample_date", F.lag("sample_date").over(by_date)))
             .groupBy("gage", "parm_cd").agg(
                 F.count("*").alias("n_samples"), F.count_if(F.col("remark") == "<").alias("n_censored"),
                 F.count("with_flow").alias("n_with_flow"), F.min("sample_date").alias("first_date"),
                 F.max("sample_date").alias("last_date"), F.max("gap").alias("longest_gap")))
    nth = F.row_number().over(Window.partitionBy("gage").orderBy("sample_date"))
    runs = (flow.withColumn("nth", nth).groupBy("gage", F.date_sub("sample_date", F.col("nth")).alias("run"))
            .agg(F.min("sample_date").alias("run_start"), F.max("sample_date").alias("run_end")))
    inside = F.date_diff(F.least("run_end", "last_date"), F.greatest("run_start", "first_date")) + 1
    covered = (found.select("gage", "parm_cd", "first_date", "last_date").join(runs, "gage")
               .where("run_start <= last_date and run_end >= first_date")
               .groupBy("gage", "parm_cd").agg(F.sum(inside).alias("flow_days")))
    missing = F.date_diff("last_date", "first_date") + 1 - F.coalesce("flow_days", F.lit(0))
    usable = (F.col("n_with_flow") > LEAST_SAMPLES) & (F.col("n_censored") / F.col("n_samples") < MOST_CENSORED)
    return found.join(covered, ["gage", "parm_cd"], "left").select(
        "gage", "parm_cd", "n_samples", "n_censored", "n_with_flow", "first_date", "last_date", "longest_gap",
        missing.cast("long").alias("missing_flow_days"), usable.alias("usable"))


def exact_median(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Median of the non-NULL values per group, by position among counted values, so no group is held in memory."""
    group = Window.partitionBy(*by)
    counted = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("times")).withColumns({
        "upto": F.sum("times").over(group.orderBy(value)), "total": F.sum("times").over(group)})
    holds = lambda place: F.max(F.when((F.col("upto") - F.col("times") < place) & (place <= F.col("upto")), F.col(value)))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return counted.groupBy(*by).agg(((holds(low) + holds(high)) / 2).alias(f"median_{value}"))


def source_differences(observations: DataFrame) -> DataFrame:
    """Compare sources that have a value for the same site, day, characteristic, fraction and unit.

    A source's value is the mean of its distinct results there, so repeated rows don't matter.  The sources' values are
    laid side by side in one row per analyte and day, without joining the observations to themselves.
    """
    analyte = ["characteristic", "fraction", "unit"]
    key = ["site_id", "sample_date", *analyte]
    values = (observations.where("result is not null and sample_date is not null and characteristic is not null")
              .select("source_rank", *key, "result").distinct()
              .groupBy("source_rank", *key).agg(F.avg("result").alias("value")))
    beside = values.groupBy(*key).agg(
        *[F.max(F.when(F.col("source_rank") == rank, F.col("value"))).alias(name) for rank, name in SOURCES.items()])
    pairs = beside.select(*analyte, F.inline(F.array(*[
        F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), F.col(a).alias("a"), F.col(b).alias("b"))
        for a, b in combinations(SOURCES.values(), 2)]))).where("a is not null and b is not null")
    by = ["source_a", "source_b", *analyte]
    middle = (F.col("a") + F.col("b")) / 2
    pairs = pairs.select(*by, (F.col("a") - F.col("b")).alias("difference"), F.when(F.col("a") == F.col("b"), 0.0).when(
        middle != 0, F.abs(F.col("a") - F.col("b")) / middle * 100.0).alias("rpd"))
    means = pairs.groupBy(*by).agg(F.count("*").alias("n_pairs"), F.avg("difference").alias("mean_difference"))
    medians = exact_median(pairs, by, "rpd").select(*[F.col(c).alias(f"__{c}") for c in by], "median_rpd")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
    return means.join(medians, same, "left").select(*by, "n_pairs", "mean_difference", "median_rpd")
