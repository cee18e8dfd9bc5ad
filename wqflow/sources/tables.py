"""Reading the raw Parquet tables and the registry-style dimensions derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wqflow.functions.values import five_digit_code

# Prefix that turns a registry station code into the portal's monitoring-location id.
STATION_PREFIX = "ST_WQX-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_site_registry(sites: DataFrame, gaged_only: bool = False,
                       prefix: str = STATION_PREFIX) -> DataFrame:
    """Station registry with ids as text and the prefixed station id used in portal results."""
    out = sites.select(
        "station_code",
        F.concat(F.lit(prefix), F.col("station_code")).alias("station_id"),
        "usgs_code", "usgs_gage", "stream_name", "lat_dd", "long_dd", "huc8", "drain_area_sq_mi",
    )
    if gaged_only:
        out = out.filter(F.col("usgs_gage").isNotNull())
    return out


def gage_areas(sites: DataFrame) -> DataFrame:
    """Drainage area per USGS gage (the largest listed when several stations share a gage)."""
    return (sites.filter(F.col("usgs_gage").isNotNull())
            .groupBy(F.col("usgs_gage").alias("gage_id"))
            .agg(F.max("drain_area_sq_mi").alias("area_sq_mi")))


def read_network(network: DataFrame) -> DataFrame:
    """Network members, each labelled '<river> <location>'."""
    return network.select(
        "gage_id", "river", "location",
        F.concat_ws(" ", "river", "location").alias("label"),
        "scale_factor", "upstream_gage", "nested",
    )


def read_daily_series(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Daily flow and concentrations per gage-day; negative flow (a missing-data sentinel) is NULL."""
    out = daily
    if start is not None:
        out = out.filter(F.col("obs_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("obs_date") <= F.lit(end).cast("date"))
    return out.select(
        "site_no", "obs_date",
        F.when(F.col("flow_cfs") >= 0, F.col("flow_cfs")).alias("q"),
        "no3_mg_per_l", "total_p_mg_per_l",
    )


LOAD_MEASURES = ("kg", "gse", "n")


def load_columns(columns) -> list[tuple[str, str, str]]:
    """(column, parameter code, measure) for every 'p<code>_<measure>' column name."""
    found = []
    for c in columns:
        if c.startswith("p") and "_" in c:
            code, measure = c[1:].split("_", 1)
            if code.isdigit() and len(code) == 5 and measure in LOAD_MEASURES:
                found.append((c, code, measure))
    return found


def read_annual_loads(annual: DataFrame) -> DataFrame:
    """The wide annual-load table as long rows (site_no, year, parameter_cd, measure, value)."""
    cols = load_columns(annual.columns)
    cells = F.array(*[
        F.struct(F.lit(code).alias("parameter_cd"), F.lit(measure).alias("measure"),
                 F.col(c).cast("double").alias("value"))
        for c, code, measure in cols
    ])
    return (annual.select("site_no", "year", F.inline(cells))
            .select("site_no", "year", "parameter_cd", "measure", "value"))


def normalised_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk triples with a NULL fraction read as '' and the code also as five characters."""
    return crosswalk.select(
        "parm_cd",
        five_digit_code("parm_cd").alias("code5"),
        F.col("characteristic_name").alias("xw_characteristic"),
        F.coalesce(F.col("sample_fraction"), F.lit("")).alias("xw_fraction"),
        F.col("measure_unit").alias("xw_unit"),
    )
