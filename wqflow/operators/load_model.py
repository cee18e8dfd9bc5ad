"""Input of the river load model, and a plain estimate to hold its annual loads against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wqflow.functions.values import KG_PER_DAY_PER_CFS_MG_L
from wqflow.operators.censoring import encode_censored
from wqflow.operators.lookup import analyte_to_code
from wqflow.operators.release import IRON, IRON_FACTOR
from wqflow.sources.tables import STATION_PREFIX


def gage_samples(observations: DataFrame, crosswalk: DataFrame, sites: DataFrame, prefix: str = STATION_PREFIX) -> DataFrame:
    """One value per gage, day and parameter code from observations of all sources.

    The best source wins, then the earliest sample of the day; rows tied on both are ordered by value and remark.
    """
    gages = sites.where("usgs_gage is not null").select(
        F.concat(F.lit(prefix), "station_code").alias("site_id"), F.col("usgs_gage").alias("gage")).distinct()
    units = crosswalk.withColumn("measure_unit", F.coalesce("measure_unit", F.lit("")))
    coded = analyte_to_code(encode_censored(observations), units, "characteristic", "fraction", "unit").join(gages, "site_id")
    first = F.min(F.struct("source_rank", F.col("sample_time").isNull(), "sample_time", "value", "remark")).alias("first")
    return (coded.where("parm_cd is not null and sample_date is not null and value is not null")
            .groupBy("gage", "sample_date", "parm_cd").agg(first)
            .select("gage", "sample_date", "parm_cd", "first.value", "first.remark", "first.source_rank"))


def flow_days(series: DataFrame) -> DataFrame:
    """Days with a known flow, one row per gage and day (the larger flow where a day is listed twice)."""
    return (series.where("q is not null and obs_date is not null").groupBy(F.col("site_no").alias("gage"), F.col("obs_date").alias("sample_date"))
            .agg(F.max("q").alias("flow_cfs")))


def check_loads(samples: DataFrame, flow: DataFrame, loads: DataFrame) -> DataFrame:
    """The model's annual loads beside flow-weighted mean concentration times the year's flow.

    ``flow`` comes from ``flow_days``, and ``loads`` are long annual loads in kg after correction.  Samples on days
    without flow don't count.  Iron is measured in µg/l, all others in mg/l.
    """
    year = lambda date: F.year(date).alias("year")
    sampled = samples.join(flow, ["gage", "sample_date"]).groupBy("gage", year("sample_date"), "parm_cd").agg(
        F.count("*").alias("n_samples"), F.sum(F.col("value") * F.col("flow_cfs")).alias("carried"),
        F.sum("flow_cfs").alias("sampled_flow"))
    yearly = flow.groupBy("gage", year("sample_date")).agg(
        F.count("*").alias("flow_days"), F.sum("flow_cfs").alias("year_flow"))
    model = loads.where("measure = 'kg' and value is not null").select(
        F.col("site_no").alias("gage"), "year", F.col("parameter_cd").alias("parm_cd"), F.col("value").alias("model_kg"))
    scale = F.when(F.col("parm_cd") == IRON, IRON_FACTOR).otherwise(1.0)
    mean = F.when(F.col("sampled_flow") != 0, F.col("carried") / F.col("sampled_flow"))
    joined = sampled.join(model, ["gage", "year", "parm_cd"]).join(yearly, ["gage", "year"]).withColumn(
        "estimate_kg", F.col("year_flow") * mean * KG_PER_DAY_PER_CFS_MG_L * scale)
    return joined.select(F.col("gage").alias("site_no"), "year", F.col("parm_cd").alias("parameter_cd"), "n_samples", "flow_days",
                         "estimate_kg", "model_kg", F.when(F.col("model_kg") != 0, F.col("estimate_kg") / F.col("model_kg")).alias("ratio"))
