"""Joins to the lookup tables: unit conversions, the parameter crosswalk, station aliases and the registry.

None of these joins carries a hint: the planner broadcasts a table while its size is
under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wqflow.sources.tables import STATION_PREFIX, normalised_crosswalk

def convert_sample_units(samples: DataFrame, units: DataFrame, code: str = "parm_cd",
                         value: str = "result_va") -> DataFrame:
    """Switch converted codes to their target code and multiply the value by the factor."""
    u = units.select(F.col("parm_cd_nwis").alias("__from"), F.col("parm_cd_storet").alias("__to"),
                     F.col("conversion").alias("__factor"))
    joined = samples.join(u, F.col(code) == F.col("__from"), "left")
    return (joined.withColumns({
        code: F.coalesce(F.col("__to"), F.col(code)),
        value: F.when(F.col("__factor").isNotNull(), F.col(value) * F.col("__factor")).otherwise(F.col(value)),
    }).drop("__from", "__to", "__factor"))


def code_to_analyte(samples: DataFrame, crosswalk: DataFrame, code: str = "parm_cd") -> DataFrame:
    """Attach (characteristic, fraction, unit) for each integer code; NULL when unmapped."""
    xw = normalised_crosswalk(crosswalk).select(
        F.col("parm_cd").alias("__code"),
        F.col("xw_characteristic").alias("characteristic"),
        F.col("xw_fraction").alias("fraction"),
        F.col("xw_unit").alias("unit"))
    return samples.join(xw, F.col(code) == F.col("__code"), "left").drop("__code")


def analyte_to_code(results: DataFrame, crosswalk: DataFrame, characteristic: str = "characteristic_name",
                    fraction: str = "result_sample_fraction_text",
                    unit: str = "result_measure_unit_code") -> DataFrame:
    """Attach the five-character parameter code for each exact (characteristic, fraction, unit)."""
    xw = normalised_crosswalk(crosswalk).select(
        "xw_characteristic", "xw_fraction", "xw_unit", F.col("code5").alias("parm_cd"))
    cond = ((F.col(characteristic) == F.col("xw_characteristic"))
            & (F.coalesce(F.col(fraction), F.lit("")) == F.col("xw_fraction"))
            & (F.coalesce(F.col(unit), F.lit("")) == F.col("xw_unit")))
    return results.join(xw, cond, "left").drop("xw_characteristic", "xw_fraction", "xw_unit")


def crosswalk_coverage(samples: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct sample codes with their row count and whether the crosswalk can translate them."""
    codes = crosswalk.select(F.col("parm_cd").alias("__code")).distinct()
    counted = samples.filter(F.col("parm_cd").isNotNull()).groupBy("parm_cd").agg(F.count("*").alias("n_rows"))
    return (counted.join(codes, F.col("parm_cd") == F.col("__code"), "left")
            .select("parm_cd", F.col("__code").isNotNull().alias("translatable"), "n_rows"))


def validate_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Repeated triples and repeated codes: the entries that break the one-to-one promise."""
    xw = normalised_crosswalk(crosswalk)
    triples = (xw.groupBy("xw_characteristic", "xw_fraction", "xw_unit").agg(F.count("*").alias("n"))
               .filter(F.col("n") > 1)
               .select(F.lit("triple").alias("kind"),
                       F.concat_ws("|", "xw_characteristic", "xw_fraction", "xw_unit").alias("key_text"), "n"))
    codes = (xw.groupBy("parm_cd").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
             .select(F.lit("code").alias("kind"), F.col("parm_cd").cast("string").alias("key_text"), "n"))
    return triples.unionByName(codes)


def registry_ids(sites: DataFrame, prefix: str = STATION_PREFIX) -> DataFrame:
    """Registry station code, its prefixed portal id, USGS site and gage."""
    return sites.select("station_code", F.concat(F.lit(prefix), F.col("station_code")).alias("station_id"),
                        "usgs_code", "usgs_gage")


def translate_site_ids(results: DataFrame, sites: DataFrame, gage: bool = False,
                       site: str = "monitoring_location_identifier", prefix: str = STATION_PREFIX) -> DataFrame:
    """Attach the USGS site (or gage) number of each prefixed station id; NULL when unknown."""
    ids = registry_ids(sites, prefix).select(
        F.col("station_id").alias("__sid"), F.col("usgs_gage" if gage else "usgs_code").alias("usgs_id"))
    return results.join(ids, F.col(site) == F.col("__sid"), "left").drop("__sid")


def attach_site_info(results: DataFrame, sites: DataFrame, site: str = "monitoring_location_identifier",
                     prefix: str = STATION_PREFIX) -> DataFrame:
    """Registry position, basin, stream and location for each result.

    Every registry station appears, with NULL result columns when it has no result;
    results at unknown sites drop out.  The stations without results are added after
    an inner join, so that a busy station's results can be split over tasks.
    """
    info = sites.select("station_code", F.concat(F.lit(prefix), F.col("station_code")).alias("__sid"),
                        "lat_dd", "long_dd", "huc8", "stream_name", "location")
    matched = results.join(info, F.col(site) == F.col("__sid"), "inner")
    seen = results.select(F.col(site).alias("__seen")).distinct()
    return matched.unionByName(info.join(seen, F.col("__sid") == F.col("__seen"), "left_anti"),
                               allowMissingColumns=True).drop("__sid")


def remap_stations(df: DataFrame, aliases: DataFrame, station: str = "station",
                   out: str = "station_id", kinds=None) -> DataFrame:
    """File rows of retired station ids under their current id (one hop, exact match)."""
    a = aliases if kinds is None else aliases.filter(F.col("id_kind").isin(*kinds))
    a = a.select(F.col("from_id").alias("__from"), F.col("to_id").alias("__to"))
    trimmed = F.trim(F.col(station))
    return (df.join(a, trimmed == F.col("__from"), "left")
            .withColumn(out, F.coalesce(F.col("__to"), trimmed))
            .drop("__from", "__to"))

