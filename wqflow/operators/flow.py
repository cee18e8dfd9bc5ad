"""Flow-duration zones and filling short gaps in the daily series.

Both take daily series as ``read_daily_series`` gives them: ``site_no``, ``obs_date``, flow ``q`` and concentrations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wqflow.functions.values import KG_PER_DAY_PER_CFS_MG_L, water_year
from wqflow.operators.loads import DAILY_PARAMETERS

#: Zones of the flow-duration curve, each with the highest exceedance percentage that belongs to it.
ZONES = {"high": 10, "moist": 40, "mid": 60, "dry": 90, "low": 100}


def load_duration(series: DataFrame) -> DataFrame:
    """Days, flow range and load per gage, parameter and zone of the gage's flow-duration curve.

    A day's exceedance is the share of the gage's days with a flow at least as high.  Days are first summed up per
    distinct flow, so that the ranking sees each flow of a gage once.
    """
    loads = {p: F.col("q") * F.col(c) * KG_PER_DAY_PER_CFS_MG_L for p, c in DAILY_PARAMETERS.items()}
    flows = series.where("q is not null").groupBy("site_no", "q").agg(
        F.count("*").alias("days"), *[F.sum(x).alias(f"{p}_kg") for p, x in loads.items()],
        *[F.count(x).alias(f"{p}_n") for p, x in loads.items()])
    gage = Window.partitionBy("site_no")
    as_high, total = F.sum("days").over(gage.orderBy(F.desc("q"))), F.sum("days").over(gage)
    zone = F.coalesce(*[F.when(F.col("as_high") * 100 <= F.col("total") * most, F.lit(z)) for z, most in ZONES.items()])
    per_parameter = F.inline(F.array(*[F.struct(
        F.lit(p).alias("parameter"), F.col(f"{p}_kg").alias("kg"), F.col(f"{p}_n").alias("n")) for p in loads]))
    zones = (flows.withColumns({"as_high": as_high, "total": total})
             .select("site_no", zone.alias("zone"), "q", "days", per_parameter)
             .groupBy("site_no", "parameter", "zone").agg(
                 F.sum("days").alias("n_days"), F.sum("n").alias("n_loads"), F.min("q").alias("min_flow"),
                 F.max("q").alias("max_flow"), F.sum("kg").alias("load_kg")))
    whole = F.sum("load_kg").over(Window.partitionBy("site_no", "parameter"))
    return zones.withColumn("whole", whole).select(
        "site_no", "parameter", "zone", "n_days", "n_loads", "min_flow", "max_flow", "load_kg",
        F.when(F.col("whole") != 0, F.col("load_kg") / F.col("whole") * 100.0).alias("load_share"))


def gap_values(series: DataFrame, columns: list[str], longest: int = 31) -> DataFrame:
    """Values for the missing days between known days at most ``longest`` days apart, on a straight line in time.

    Returns ``site_no``, ``obs_date`` and ``filled_<column>`` for each column, one row per gage and day with a fill.
    """
    known = (series.where("obs_date is not null and site_no is not null")
             .select("site_no", "obs_date", F.inline(F.array(*[
                 F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in columns])))
             .where("value is not null").groupBy("site_no", "measure", "obs_date").agg(F.avg("value").alias("value")))
    order = Window.partitionBy("site_no", "measure").orderBy("obs_date")
    days = F.date_diff("next_date", "obs_date")
    gaps = (known.withColumns({"next_date": F.lead("obs_date").over(order), "next_value": F.lead("value").over(order)})
            .where(days.between(2, longest)).withColumn("days", days)
            .withColumn("day", F.explode(F.sequence(F.lit(1), F.col("days") - 1))))
    value = F.col("value") + (F.col("next_value") - F.col("value")) * F.col("day") / F.col("days")
    return (gaps.select("site_no", F.date_add("obs_date", F.col("day")).alias("obs_date"), "measure", value.alias("value"))
            .groupBy("site_no", "obs_date")
            .agg(*[F.max(F.when(F.col("measure") == c, F.col("value"))).alias(f"filled_{c}") for c in columns]))


def gap_filled_annual_loads(series: DataFrame, longest: int = 31) -> DataFrame:
    """Annual loads per gage, water year and parameter: ``load_kg`` with short gaps filled, ``unfilled_kg`` without."""
    columns = ["q", *DAILY_PARAMETERS.values()]
    days = series.join(gap_values(series, columns, longest), ["site_no", "obs_date"], "full")
    filled = {c: F.coalesce(c, f"filled_{c}") for c in columns}
    loads = F.inline(F.array(*[F.struct(
        F.lit(p).alias("parameter"), (filled["q"] * filled[c] * KG_PER_DAY_PER_CFS_MG_L).alias("load_kg"),
        (F.col("q") * F.col(c) * KG_PER_DAY_PER_CFS_MG_L).alias("unfilled_kg")) for p, c in DAILY_PARAMETERS.items()]))
    return (days.select("site_no", water_year("obs_date").alias("water_year"), loads)
            .groupBy("site_no", "water_year", "parameter")
            .agg(F.sum("load_kg").alias("load_kg"), F.sum("unfilled_kg").alias("unfilled_kg")))
