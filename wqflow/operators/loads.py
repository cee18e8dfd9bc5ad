"""Daily and annual loads, the gage-network roll-up, and period comparisons for the load report.

After the daily-to-annual aggregate (the one large shuffle) everything works on
site x year rows.  The network is a dimension of at most one upstream hop.
Dense panels (every river x every year) are built by exploding scalar-subquery
arrays of the distinct years and parameters, so no cross join is planned; their
size is that of the output panel.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wqflow.functions.values import ACRES_PER_SQ_MI, KG_PER_DAY_PER_CFS_MG_L, KG_PER_LB, M3_PER_FT3, water_year
from wqflow.sources.tables import gage_areas, read_daily_series, read_network

# Concentration columns of the daily series and the parameter names their loads get.
DAILY_PARAMETERS = {"no3": "no3_mg_per_l", "total_p": "total_p_mg_per_l"}
BASELINE = (1980, 1996)
STUDY = (2017, 2021)
STATEWIDE = "Statewide"


def daily_loads(series: DataFrame) -> DataFrame:
    """kg/day per gage-day and parameter: flow (cfs) x concentration (mg/L) x 2.44657152."""
    loads = F.array(*[F.struct(F.lit(name).alias("parameter"),
                               (F.col("q") * F.col(col) * KG_PER_DAY_PER_CFS_MG_L).alias("load_kg"))
                      for name, col in DAILY_PARAMETERS.items()])
    return series.select("site_no", "obs_date", water_year("obs_date").alias("water_year"),
                         F.inline(loads)).select("site_no", "obs_date", "water_year", "parameter", "load_kg")


def annual_loads(daily: DataFrame, empty_as_zero: bool = False) -> DataFrame:
    """Sum of daily loads per gage, water year and parameter, with the number of contributing days."""
    agg = daily.groupBy("site_no", "water_year", "parameter").agg(
        F.sum("load_kg").alias("load_kg"), F.count("load_kg").alias("n_days"))
    if empty_as_zero:
        agg = agg.withColumn("load_kg", F.coalesce("load_kg", F.lit(0.0)))
    return agg


def annual_mean_flow(series: DataFrame) -> DataFrame:
    """Mean daily flow per gage and water year, and the number of days with flow."""
    return (series.groupBy("site_no", water_year("obs_date").alias("water_year"))
            .agg(F.avg("q").alias("mean_flow"), F.count("q").alias("n_days")))


def members(network: DataFrame) -> DataFrame:
    """Network members that are not flagged nested, with their river label."""
    return (read_network(network).filter(~F.coalesce(F.col("nested"), F.lit(False)))
            .select("gage_id", F.col("label").alias("river"), "scale_factor", "upstream_gage"))


def _distinct_array(df: DataFrame, col: str):
    """A scalar subquery holding the sorted distinct values of one column."""
    return df.select(F.array_sort(F.collect_set(col))).scalar()


def network_rollup(values: DataFrame, network: DataFrame, site: str, year: str, value: str | list[str],
                   by=(), nested: bool = True, require_present: bool = True) -> DataFrame:
    """Roll gage values up to rivers: (gage - upstream gage) x scale factor, or gage x scale.

    The output is dense over members x every year (x every ``by`` value) present in
    ``values``; a missing gage or upstream value gives NULL, never 0.  ``value`` names one
    column or several, which are rolled up side by side.  ``values`` is
    read several times (year list, members present, gage and upstream joins), so
    pass a stored table rather than a plan over the daily data.
    """
    by, measures = list(by), _names(value)
    m = members(network)
    if require_present:
        m = m.join(values.select(F.col(site).alias("gage_id")).distinct(), "gage_id", "left_semi")
    grid = m.withColumn(year, F.explode(_distinct_array(values, year)))
    for b in by:
        grid = grid.withColumn(b, F.explode(_distinct_array(values, b)))
    v = values.select(F.col(site).alias("__s"), F.col(year).alias("__y"), *[F.col(b).alias(f"__{b}") for b in by],
                      *[F.col(c).alias(f"__v_{c}") for c in measures])
    up = v.select(F.col("__s").alias("__us"), F.col("__y").alias("__uy"),
                  *[F.col(f"__{b}").alias(f"__u{b}") for b in by],
                  *[F.col(f"__v_{c}").alias(f"__uv_{c}") for c in measures])
    cond = (F.col("gage_id") == F.col("__s")) & (F.col(year) == F.col("__y"))
    ucond = (F.col("upstream_gage") == F.col("__us")) & (F.col(year) == F.col("__uy"))
    for b in by:
        cond = cond & (F.col(b) == F.col(f"__{b}"))
        ucond = ucond & (F.col(b) == F.col(f"__u{b}"))
    joined = grid.join(v, cond, "left").join(up, ucond, "left")
    has_upstream = F.col("upstream_gage").isNotNull() if nested else F.lit(False)
    rolled = [(F.when(has_upstream, F.col(f"__v_{c}") - F.col(f"__uv_{c}")).otherwise(F.col(f"__v_{c}"))
               * F.col("scale_factor")).alias(c) for c in measures]
    return joined.select("river", "gage_id", year, *by, *rolled)


def network_loads(annual: DataFrame, network: DataFrame, nested: bool = True) -> DataFrame:
    """River annual loads: subtract the upstream gage, then apply the scale factor."""
    return network_rollup(annual, network, "site_no", "water_year", "load_kg", ["parameter"], nested)


def network_flow(flow: DataFrame, network: DataFrame) -> DataFrame:
    """River annual mean flow rolled up with the same network rule as loads."""
    return network_rollup(flow, network, "site_no", "water_year", "mean_flow")


def river_areas(network: DataFrame, sites: DataFrame) -> DataFrame:
    """Network-adjusted drainage area per river, in square miles and acres."""
    m = members(network)
    areas = gage_areas(sites)
    a = areas.select(F.col("gage_id").alias("__g"), F.col("area_sq_mi").alias("__a"))
    u = areas.select(F.col("gage_id").alias("__ug"), F.col("area_sq_mi").alias("__ua"))
    j = m.join(a, F.col("gage_id") == F.col("__g"), "left").join(u, F.col("upstream_gage") == F.col("__ug"), "left")
    sq = F.when(F.col("upstream_gage").isNotNull(), (F.col("__a") - F.col("__ua")) * F.col("scale_factor")).otherwise(
        F.col("__a") * F.col("scale_factor"))
    return j.select("river", sq.alias("area_sq_mi"), (sq * ACRES_PER_SQ_MI).alias("area_acres"))


def basin_yields(river_loads: DataFrame, areas: DataFrame) -> DataFrame:
    """River load divided by the network-adjusted drainage area in acres."""
    j = river_loads.join(areas.select("river", "area_acres"), "river", "left")
    return j.select("river", "water_year", "parameter", "area_acres",
                    F.when(F.col("area_acres") != 0, F.col("load_kg") / F.col("area_acres")).alias("yield_kg_per_acre"))


def flow_adjusted_loads(river_loads: DataFrame, river_flow: DataFrame) -> DataFrame:
    """River load divided by the network-wide flow of the same water year."""
    total = river_flow.groupBy("water_year").agg(F.sum("mean_flow").alias("network_flow"))
    j = river_loads.join(total, "water_year", "left")
    return j.select("river", "water_year", "parameter", "network_flow",
                    F.when(F.col("network_flow") != 0, F.col("load_kg") / F.col("network_flow")).alias("adjusted"))


def statewide_totals(river_loads: DataFrame, areas: DataFrame | None = None, mode: str = "load",
                     label: str = STATEWIDE) -> DataFrame:
    """River rows plus a yearly all-rivers total; in yield mode, total load over the area of all rivers, with loads or not."""
    rows = river_loads.select("river", "water_year", "parameter", F.col("load_kg").alias("value"))
    totals = rows.groupBy("water_year", "parameter").agg(F.sum("value").alias("value"))
    if mode == "yield":
        acres = areas.select("river", "area_acres")
        rows = (rows.join(acres, "river", "left")
                .withColumn("value", F.when(F.col("area_acres") != 0, F.col("value") / F.col("area_acres")))
                .drop("area_acres"))
        total_area = acres.agg(F.sum("area_acres")).scalar()
        totals = totals.withColumn("value", F.when(total_area != 0, F.col("value") / total_area))
    elif mode != "load":
        raise ValueError("mode must be 'load' or 'yield'")
    return rows.unionByName(totals.withColumn("river", F.lit(label)).select("river", "water_year", "parameter", "value"))


def densify_panel(df: DataFrame, entity: str = "river", year: str = "water_year", by: str = "parameter",
                  value: str = "load_kg") -> DataFrame:
    """Every entity x every parameter x every year present, with gaps as NULL values."""
    grid = (df.select(entity).distinct()
            .withColumn(by, F.explode(_distinct_array(df, by)))
            .withColumn(year, F.explode(_distinct_array(df, year))))
    return grid.join(df.select(entity, year, by, value), [entity, year, by], "left").select(entity, year, by, value)


def complete_years(panel: DataFrame, how: str = "any", year: str = "water_year", value: str = "load_kg") -> DataFrame:
    """Years in which every value is present ('any'), or at least one is ('all')."""
    stats = panel.groupBy(year).agg(F.count("*").alias("__n"), F.count(value).alias("__v"))
    keep = stats.filter(F.col("__v") == F.col("__n")) if how == "any" else stats.filter(F.col("__v") > 0)
    return panel.join(keep.select(year), year, "left_semi").select(*panel.columns)


def _names(by) -> list:
    """Grouping columns given as one name or a sequence of names."""
    return [by] if isinstance(by, str) else list(by)


def period_mean_se(panel: DataFrame, periods=None, entity: str = "river", by="parameter",
                   year: str = "water_year", value: str = "load_kg") -> DataFrame:
    """Period mean, SE = population SD / sqrt(years on the axis, missing ones included), and 95% band.

    ``by`` is one column name or several; the statistics are per entity, ``by`` and period.  Periods may overlap: a year
    counts in each that contains it.
    """
    periods = periods or {"baseline": BASELINE, "study": STUDY}
    by = _names(by)
    within = [F.when(F.col(year).between(start, end), F.lit(name)) for name, (start, end) in periods.items()]
    tagged = panel.withColumn("period", F.explode(F.array_compact(F.array(*within))))
    agg = tagged.groupBy(entity, *by, "period").agg(
        F.avg(value).alias("mean"), F.stddev_pop(value).alias("__sd"), F.count("*").alias("n_years"))
    se = F.col("__sd") / F.sqrt(F.col("n_years").cast("double"))
    return agg.select(entity, *by, "period", "mean", se.alias("se"), (F.col("mean") - 1.96 * se).alias("lower"),
                      (F.col("mean") + 1.96 * se).alias("upper"), "n_years")


def _two_periods(stats: DataFrame, entity: str, by) -> DataFrame:
    by = _names(by)
    b = stats.filter(F.col("period") == "baseline").select(entity, *by, F.col("mean").alias("baseline_mean"),
                                                            F.col("se").alias("__se1"))
    s = stats.filter(F.col("period") == "study").select(entity, *by, F.col("mean").alias("study_mean"),
                                                         F.col("se").alias("__se2"))
    return b.join(s, [entity, *by], "full")


def change_by_basin(panel: DataFrame, baseline=BASELINE, study=STUDY, entity: str = "river",
                    by="parameter", value: str = "value") -> DataFrame:
    """Study mean - baseline mean per river, with SE sqrt(se1^2 + se2^2) and a 95% band."""
    by = _names(by)
    stats = period_mean_se(panel, {"baseline": baseline, "study": study}, entity, by, value=value)
    j = _two_periods(stats, entity, by)
    ok = F.col("baseline_mean").isNotNull() & F.col("study_mean").isNotNull()
    change = F.when(ok, F.col("study_mean") - F.col("baseline_mean"))
    se = F.when(ok, F.sqrt(F.col("__se1") * F.col("__se1") + F.col("__se2") * F.col("__se2")))
    return j.select(entity, *by, "baseline_mean", "study_mean", change.alias("change"), se.alias("se"),
                    (change - 1.96 * se).alias("lower"), (change + 1.96 * se).alias("upper"))


def period_percent_change(panel: DataFrame, baseline=BASELINE, study=STUDY, entity: str = "river",
                          by="parameter", value: str = "load_kg") -> DataFrame:
    """(study mean - baseline mean) / baseline mean x 100 per river."""
    by = _names(by)
    stats = period_mean_se(panel, {"baseline": baseline, "study": study}, entity, by, value=value)
    j = _two_periods(stats, entity, by)
    pct = F.when(F.col("study_mean").isNotNull() & (F.col("baseline_mean") != 0),
                 (F.col("study_mean") - F.col("baseline_mean")) / F.col("baseline_mean") * 100.0)
    return j.select(entity, *by, "baseline_mean", "study_mean", pct.alias("pct"))


def percent_above_baseline(river_loads: DataFrame, baseline=BASELINE) -> DataFrame:
    """Each year's value as a percentage above or below the river's baseline-period mean.

    The baseline mean is a window average over the river's own years (one row per
    year), so the loads are read once rather than joined to their own aggregate.
    A row with no river or parameter has no baseline mean (NULL keys match nothing).
    """
    in_base = F.col("water_year").between(*baseline)
    keyed = F.col("river").isNotNull() & F.col("parameter").isNotNull()
    mean = F.when(keyed, F.avg(F.when(in_base, F.col("load_kg"))).over(Window.partitionBy("river", "parameter")))
    j = river_loads.withColumn("__m", mean)
    pct = F.when(F.col("__m") != 0, F.col("load_kg") / F.col("__m") * 100.0 - 100.0)
    return j.select("river", "water_year", "parameter", pct.alias("pct"))


def supplement_network(primary: DataFrame, secondary: DataFrame, sites=None,
                       labels=("daily", "annual")) -> DataFrame:
    """Borrow sites' series from a second dataset, both restricted to years present in both."""
    years = (primary.select("year").distinct().intersect(secondary.select("year").distinct()))
    if sites is None:
        borrowed = secondary.join(primary.select("site_no").distinct(), "site_no", "left_anti")
    else:
        borrowed = secondary.filter(F.col("site_no").isin(*sites))
    a = primary.withColumn("source", F.lit(labels[0]))
    b = borrowed.withColumn("source", F.lit(labels[1]))
    cols = ["site_no", "year", "parameter", "load_kg", "source"]
    return a.select(*cols).unionByName(b.select(*cols)).join(years, "year", "left_semi").select(*cols)


MASS_UNITS = {"lb": 1.0 / KG_PER_LB, "kt": 1e-6}


def convert_report_units(values: DataFrame, mass_unit: str = "lb") -> DataFrame:
    """Convert each value by its unit: kg -> lb or kt, m3/s -> cfs, mi2 -> acre."""
    if mass_unit not in MASS_UNITS:
        raise ValueError("mass_unit must be 'lb' or 'kt'")
    u, v = F.col("unit"), F.col("value")
    kg = v / KG_PER_LB if mass_unit == "lb" else v * 1e-6
    new_value = (F.when(u == "kg", kg).when(u == "m3/s", v / M3_PER_FT3)
                 .when(u == "mi2", v * ACRES_PER_SQ_MI).otherwise(v))
    new_unit = (F.when(u == "kg", F.lit(mass_unit)).when(u == "m3/s", F.lit("cfs"))
                .when(u == "mi2", F.lit("acre")).otherwise(u))
    return values.withColumns({"value": new_value, "unit": new_unit})


def order_rivers_by_area(network: DataFrame, sites: DataFrame, total_label: str = "Total") -> DataFrame:
    """Report order: the total first, then rivers by falling drainage area (NULL last, ties by name)."""
    areas = gage_areas(sites)
    rivers = network.join(areas, "gage_id", "left").select("river", "area_sq_mi")
    ranked = rivers.withColumn("position", (F.row_number().over(
        Window.orderBy(F.col("area_sq_mi").desc_nulls_last(), F.col("river"))) + 1).cast("int"))
    total = network.sparkSession.createDataFrame([(total_label, None, 1)],
                                                 "river string, area_sq_mi double, position int")
    return total.unionByName(ranked)


def select_network_members(network: DataFrame, annual_table: DataFrame, nested: bool = False) -> DataFrame:
    """Annual loads of the members whose nested flag is absent or equal to ``nested``."""
    m = read_network(network).filter(F.col("nested").isNull() | (F.col("nested") == F.lit(nested)))
    return (annual_table.join(m.select("gage_id", "label"), F.col("site_no") == F.col("gage_id"), "inner")
            .select("gage_id", "label", "year", F.col("p00665_kg").alias("tp_kg"),
                    F.col("p00630_kg").alias("no3_kg")))


def running_mean_loads(totals: DataFrame, years: int = 5, baseline=BASELINE) -> DataFrame:
    """Mean over each row's water year and those before it, ``years`` in all, compared with the baseline mean.

    The window counts calendar years, so a year without a row is missing rather than replaced by an earlier one.
    """
    series = Window.partitionBy("river", "parameter")
    recent = series.orderBy("water_year").rangeBetween(1 - years, 0)
    rows = totals.select(
        "river", "water_year", "parameter", F.avg("value").over(recent).alias("running_mean"),
        F.count("value").over(recent).alias("n_values"),
        F.avg(F.when(F.col("water_year").between(*baseline), F.col("value"))).over(series).alias("baseline_mean"))
    return rows.withColumn("pct", F.when(F.col("baseline_mean") != 0,
                                         F.col("running_mean") / F.col("baseline_mean") * 100.0 - 100.0))
