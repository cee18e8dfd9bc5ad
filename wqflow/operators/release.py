"""Cutting the annual-load data release: corrections, release names, flow and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wqflow.functions.values import M3_PER_FT3
from wqflow.sources.tables import load_columns

IRON = "01045"
IRON_FACTOR = 0.001  # the iron loads were computed in g, not kg

# Release names of the loaded parameters.
RELEASE_NAMES = {
    "00530": "total suspended solids", "00535": "volatile suspended solids", "00600": "total nitrogen",
    "00610": "ammonia nitrogen", "00625": "organic nitrogen", "00630": "nitrate nitrogen",
    "00665": "total phosphorus", "00666": "dissolved phosphorus", "00667": "particulate phosphorus",
    "00946": "sulfate", "80154": "suspended sediment", "99220": "chloride", "01045": "iron",
}
MEASURE_NAMES = {"kg": "kg", "gse": "gse", "n": "count"}


def correct_annual_loads(long_loads: DataFrame, blank_cells=(), iron_code: str = IRON,
                         iron_factor: float = IRON_FACTOR) -> DataFrame:
    """Blank listed (site, year, code) load and SE cells; rescale the iron load and SE."""
    is_mass = F.col("measure").isin("kg", "gse")
    value = F.when(is_mass & (F.col("parameter_cd") == iron_code), F.col("value") * iron_factor).otherwise(F.col("value"))
    if blank_cells:
        cells = long_loads.sparkSession.createDataFrame(
            [(s, int(y), c) for s, y, c in blank_cells], "__s string, __y int, __c string")
        long_loads = long_loads.join(
            cells.withColumn("__blank", F.lit(True)),
            (F.col("site_no") == F.col("__s")) & (F.col("year") == F.col("__y")) & (F.col("parameter_cd") == F.col("__c")),
            "left").drop("__s", "__y", "__c")
        value = F.when(is_mass & F.coalesce(F.col("__blank"), F.lit(False)), F.lit(None).cast("double")).otherwise(value)
        return long_loads.withColumn("value", value).drop("__blank")
    return long_loads.withColumn("value", value)


def correct_load_columns(annual_table: DataFrame, blank_cells=(), iron_code: str = IRON,
                         iron_factor: float = IRON_FACTOR) -> DataFrame:
    """The corrections of ``correct_annual_loads`` on the wide annual-load table, whose load columns become doubles."""
    listed = {}
    for site, year, code in blank_cells:
        listed.setdefault((site, int(year)), []).append(code)
    table = annual_table
    if listed:
        cells = table.sparkSession.createDataFrame([(*key, codes) for key, codes in listed.items()],
                                                   "site_no string, year int, __blank array<string>")
        table = table.join(cells, ["site_no", "year"], "left")
    corrected = {}
    for column, code, measure in load_columns(annual_table.columns):
        value = F.col(column).cast("double")
        if measure in ("kg", "gse"):
            value = value * iron_factor if code == iron_code else value
            value = F.when(~F.coalesce(F.array_contains("__blank", code), F.lit(False)), value) if listed else value
        corrected[column] = value
    return table.withColumns(corrected).select(*annual_table.columns)


def attach_annual_flow(long_loads: DataFrame, flow: DataFrame) -> DataFrame:
    """Annual mean flow (m3/s) per load row, keeping every load row."""
    f = flow.select(F.col("site_no").alias("__s"), F.col("water_year").alias("__y"),
                    (F.col("mean_flow") * M3_PER_FT3).alias("mean_flow_cms"))
    return (long_loads.join(f, (F.col("site_no") == F.col("__s")) & (F.col("year") == F.col("__y")), "left")
            .drop("__s", "__y"))


def release_name_map(columns) -> list[tuple[str, str]]:
    """(raw column, release name) for the released columns of the wide annual-load table."""
    out = [("site_no", "site"), ("year", "year")] if "site_no" in columns else []
    for col, code, measure in load_columns(columns):
        if code in RELEASE_NAMES:
            out.append((col, f"{RELEASE_NAMES[code]} [{MEASURE_NAMES[measure]}]"))
    if "mean_flow_cms" in columns:
        out.append(("mean_flow_cms", "flow [cms]"))
    return out


def name_release_columns(annual_table: DataFrame) -> DataFrame:
    """The release-name mapping of a wide annual-load table, as rows."""
    return annual_table.sparkSession.createDataFrame(release_name_map(annual_table.columns),
                                                     "raw_name string, release_name string")


def to_release(annual_table: DataFrame) -> DataFrame:
    """Rename released columns and drop rows whose measures are all missing."""
    mapping = release_name_map(annual_table.columns)
    out = annual_table.select(*[F.col(raw).alias(name) for raw, name in mapping])
    measures = [name for raw, name in mapping if raw not in ("site_no", "year")]
    return out.dropna(how="all", subset=measures)


def profile_table(df: DataFrame, skip=("site_no",), year: str = "year") -> DataFrame:
    """Row count, non-missing count and maximum per column, plus the sorted list of years.

    One aggregation pass; the year list holds only the distinct years.
    """
    cols = [c for c in df.columns if c not in skip]
    aggs = [F.count("*").alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"__n{i}"), F.max(F.col(c).cast("double")).alias(f"__m{i}")]
    aggs.append(F.array_sort(F.collect_set(year)).alias("__years"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col("__rows").alias("n_rows"), F.col(f"__n{i}").alias("n_values"),
                     F.col(f"__m{i}").alias("max"), F.lit(None).cast("array<int>").alias("years"))
            for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("year_list").alias("column"), F.col("__rows").alias("n_rows"),
                         F.size("__years").cast("long").alias("n_values"), F.lit(None).cast("double").alias("max"),
                         F.col("__years").cast("array<int>").alias("years")))
    return one.select(F.inline(F.array(*rows)))
