"""The annual load report: daily loads, annual sums, network roll-up and period comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wqflow.functions.values import KG_PER_LB
from wqflow.operators import flow as fl
from wqflow.operators import loads as ld
from wqflow.sources import tables as T
from wqflow.sources.sinks import publish, report, store


def _t(spark, data_dir, name):
    return T.read_table(spark, data_dir, name)


def _series(spark, data_dir):
    return T.read_daily_series(_t(spark, data_dir, "daily_flow"))


def daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily nitrate and total phosphorus loads in kg/day, with the water year."""
    return ld.daily_loads(_series(spark, data_dir))


def annual_loads(spark: SparkSession, data_dir: str, empty_as_zero: bool = False) -> DataFrame:
    """Annual loads per gage, water year and parameter."""
    return ld.annual_loads(ld.daily_loads(_series(spark, data_dir)), empty_as_zero)


def annual_mean_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily flow per gage and water year."""
    return ld.annual_mean_flow(_series(spark, data_dir))


def stored_annual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual loads written once: the roll-up reads them several times, the daily table only once."""
    return store(spark, annual_loads(spark, data_dir), "annual_loads_from_daily")


def stored_annual_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean flow written once, for the same reason."""
    return store(spark, annual_mean_flow(spark, data_dir), "annual_flow_from_daily")


def network_loads(spark: SparkSession, data_dir: str, nested: bool = True) -> DataFrame:
    """River annual loads rolled up over the gage network."""
    return ld.network_loads(stored_annual_loads(spark, data_dir), _t(spark, data_dir, "gage_network"), nested)


def stored_river_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """River loads written once, for the panel jobs that read them several times.

    A dense panel reads its input for the river list, the year and parameter axes
    and the values; reading a stored table keeps those reads from each repeating
    the network roll-up.
    """
    return store(spark, network_loads(spark, data_dir), "river_loads")


def _areas(spark, data_dir):
    return ld.river_areas(_t(spark, data_dir, "gage_network"), _t(spark, data_dir, "sites"))


def basin_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """River annual loads per acre of network-adjusted drainage area."""
    return ld.basin_yields(network_loads(spark, data_dir), _areas(spark, data_dir))


def flow_adjusted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """River annual loads divided by the network-wide flow of the year."""
    flow = ld.network_flow(stored_annual_flow(spark, data_dir), _t(spark, data_dir, "gage_network"))
    return ld.flow_adjusted_loads(network_loads(spark, data_dir), flow)


def statewide_totals(spark: SparkSession, data_dir: str, mode: str = "load") -> DataFrame:
    """River loads (or yields) with a yearly statewide total."""
    return ld.statewide_totals(network_loads(spark, data_dir), _areas(spark, data_dir), mode)


def densify_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """River annual loads over every river x parameter x year present."""
    return ld.densify_panel(stored_river_loads(spark, data_dir))


def complete_years(spark: SparkSession, data_dir: str, how: str = "any") -> DataFrame:
    """The dense river panel restricted to complete years."""
    return ld.complete_years(densify_panel(spark, data_dir), how)


def period_mean_se(spark: SparkSession, data_dir: str, baseline=ld.BASELINE, study=ld.STUDY) -> DataFrame:
    """Mean, standard error and 95% band of river annual loads per period."""
    return ld.period_mean_se(densify_panel(spark, data_dir), {"baseline": baseline, "study": study})


def _mode_panel(spark, data_dir, mode, river_loads=None):
    river_loads = stored_river_loads(spark, data_dir) if river_loads is None else river_loads
    totals = ld.statewide_totals(river_loads, _areas(spark, data_dir), mode)
    return ld.densify_panel(totals, value="value")


def change_by_basin(spark: SparkSession, data_dir: str, mode: str = "load", baseline=ld.BASELINE,
                    study=ld.STUDY) -> DataFrame:
    """Change in mean annual load (or yield) per river and statewide between two periods."""
    c = ld.change_by_basin(_mode_panel(spark, data_dir, mode), baseline, study)
    return c.select("river", "parameter", "change", "se", "lower", "upper")


def period_percent_change(spark: SparkSession, data_dir: str, baseline=ld.BASELINE, study=ld.STUDY) -> DataFrame:
    """Percent change of the study mean against the baseline mean per river."""
    return ld.period_percent_change(densify_panel(spark, data_dir), baseline, study)


def percent_above_baseline(spark: SparkSession, data_dir: str, baseline=ld.BASELINE) -> DataFrame:
    """Each year's river load as a percentage above its baseline mean."""
    return ld.percent_above_baseline(network_loads(spark, data_dir), baseline)


def report_frame(spark: SparkSession, data_dir: str, baseline=ld.BASELINE, study=ld.STUDY) -> DataFrame:
    """The load report rows for the three modes, in report units (lb, lb/acre, cfs).

    River loads feed two modes, so they are stored once and read by both.  Each
    mode's dense panel (river rows plus the statewide total) is built on its own
    axis of rivers, parameters and years; the three panels are stored together,
    tagged by mode, and the period statistics run once over all of them.  The
    panels have one row per river, parameter and year, whatever the data volume.
    """
    river_loads = stored_river_loads(spark, data_dir)
    flow = ld.network_flow(stored_annual_flow(spark, data_dir), _t(spark, data_dir, "gage_network"))
    flow = ld.statewide_totals(flow.withColumn("parameter", F.lit("flow")).withColumnRenamed("mean_flow", "load_kg"))
    panels = [_mode_panel(spark, data_dir, "load", river_loads).withColumn("mode", F.lit("load")),
              _mode_panel(spark, data_dir, "yield", river_loads).withColumn("mode", F.lit("yield")),
              ld.densify_panel(flow, value="value").withColumn("mode", F.lit("flow"))]
    panel = store(spark, panels[0].unionByName(panels[1]).unionByName(panels[2]), "report_panels")
    c = ld.change_by_basin(panel, baseline, study, by=["mode", "parameter"])
    # Loads and yields are reported in pounds; flow keeps its unit.
    factor = F.when(F.col("mode") == "flow", F.lit(1.0)).otherwise(F.lit(1.0 / KG_PER_LB))
    pct = F.when(F.col("study_mean").isNotNull() & (F.col("baseline_mean") != 0),
                 (F.col("study_mean") - F.col("baseline_mean")) / F.col("baseline_mean") * 100.0)
    return c.select("river", "parameter", "mode",
                    (F.col("baseline_mean") * factor).alias("baseline_mean"),
                    (F.col("study_mean") * factor).alias("study_mean"),
                    (F.col("change") * factor).alias("change"), (F.col("se") * factor).alias("se"),
                    pct.alias("pct"))


def load_report(spark: SparkSession, data_dir: str, baseline=ld.BASELINE, study=ld.STUDY) -> DataFrame:
    """How much each river's and the state's load, yield and flow changed; stored as report tables."""
    out = publish(spark, report_frame(spark, data_dir, baseline, study), "load_report", partition_by="mode")
    report("load_report", {"rows": out.count()})
    return out


def supplement_network(spark: SparkSession, data_dir: str, sites=None) -> DataFrame:
    """Daily-derived annual loads supplemented with other sites' series from the annual table."""
    a = stored_annual_loads(spark, data_dir).select("site_no", F.col("water_year").alias("year"), "parameter", "load_kg")
    table = _t(spark, data_dir, "annual_loads")
    b = table.select("site_no", "year", F.inline(F.array(
        F.struct(F.lit("total_p").alias("parameter"), F.col("p00665_kg").alias("load_kg")),
        F.struct(F.lit("no3").alias("parameter"), F.col("p00630_kg").alias("load_kg")))))
    return ld.supplement_network(a, b, sites)


def convert_report_units(spark: SparkSession, data_dir: str, mass_unit: str = "lb") -> DataFrame:
    """Annual loads, flows and drainage areas converted to report units."""
    long = T.read_annual_loads(_t(spark, data_dir, "annual_loads")).filter(F.col("measure") == "kg")
    loads = long.select(F.col("site_no").alias("id"), "year", F.col("parameter_cd").alias("parameter"), "value",
                        F.lit("kg").alias("unit"))
    flow = _t(spark, data_dir, "annual_loads").select(
        F.col("site_no").alias("id"), "year", F.lit("flow").alias("parameter"), F.col("mean_flow_cms").alias("value"),
        F.lit("m3/s").alias("unit"))
    area = _t(spark, data_dir, "sites").select(
        F.col("usgs_gage").alias("id"), F.lit(None).cast("int").alias("year"), F.lit("area").alias("parameter"),
        F.col("drain_area_sq_mi").alias("value"), F.lit("mi2").alias("unit"))
    rows = loads.unionByName(flow).unionByName(area).filter(F.col("value").isNotNull())
    return ld.convert_report_units(rows, mass_unit)


def order_rivers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order of the network rivers."""
    return ld.order_rivers_by_area(_t(spark, data_dir, "gage_network"), _t(spark, data_dir, "sites"))


def select_network_members(spark: SparkSession, data_dir: str, nested: bool = False) -> DataFrame:
    """Annual loads of the network members selected by their nested flag."""
    return ld.select_network_members(_t(spark, data_dir, "gage_network"), _t(spark, data_dir, "annual_loads"), nested)


def running_mean_loads(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """River and statewide loads as running means, so that single wet or dry years don't mislead."""
    return ld.running_mean_loads(ld.statewide_totals(stored_river_loads(spark, data_dir)), years)


def load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which flows each gage carries its nutrient load: days and load share per zone of its flow-duration curve."""
    return fl.load_duration(_series(spark, data_dir))


def gap_filled_river_loads(spark: SparkSession, data_dir: str, longest: int = 31) -> DataFrame:
    """River annual loads with short gaps in flow and concentration filled, beside the loads without filling."""
    annual = store(spark, fl.gap_filled_annual_loads(_series(spark, data_dir), longest), "gap_filled_annual_loads")
    rolled = ld.network_rollup(annual, _t(spark, data_dir, "gage_network"), "site_no", "water_year",
                               ["load_kg", "unfilled_kg"], ["parameter"])
    return rolled.select("river", "water_year", "parameter", "load_kg", "unfilled_kg")
