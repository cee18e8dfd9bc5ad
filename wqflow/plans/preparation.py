"""Preparing lab results: cleaning, recoding, censoring, lookups, source mapping and harmonisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wqflow.functions.names import analysis_name, column_name, report_label
from wqflow.functions.times import clock_from_h_m, clock_from_hhmm
from wqflow.functions.values import parse_number
from wqflow.operators import censoring as cen
from wqflow.operators import clean as cl
from wqflow.operators import lookup as lk
from wqflow.operators import observations as ob
from wqflow.operators.agreement import source_differences
from wqflow.operators.matrices import cleaned_portal_values
from wqflow.sources import tables as T
from wqflow.sources.sinks import publish, report, scratch_tables


def _t(spark, data_dir, name):
    return T.read_table(spark, data_dir, name)


def clean_wqp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal results after the ordered relabelling rules."""
    c = cl.clean_wqp(_t(spark, data_dir, "wqp_results"))
    return c.select(F.col("monitoring_location_identifier").alias("site_id"),
                    F.col("activity_identifier").alias("activity_id"),
                    F.col("activity_start_date").alias("sample_date"),
                    F.col(cl.C).alias("characteristic"), F.col(cl.FR).alias("fraction"), F.col(cl.U).alias("unit"),
                    F.col("result_measure_value").alias("value_text"),
                    F.col("detection_limit_value").alias("detection_limit"))


def recode_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """USGS samples with equivalent codes merged and unused codes deleted."""
    r = cl.recode_parameters(_t(spark, data_dir, "nwis_samples"))
    return r.select("site_no", "sample_dt", "parm_cd", "remark_cd", "result_va")


def split_censored(spark: SparkSession, data_dir: str, codes=("<",)) -> DataFrame:
    """USGS results split into a measured value and a detection limit by remark."""
    s = cen.split_censored(_t(spark, data_dir, "nwis_samples"), "result_va", "remark_cd", codes)
    return s.select("site_no", "sample_dt", "parm_cd", "remark_cd", "result", "detection_limit")


def encode_censored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal results as one value with a censoring remark."""
    raw = _t(spark, data_dir, "wqp_results").withColumns({
        "result": parse_number("result_measure_value"), "detection_limit": F.col("detection_limit_value")})
    e = cen.encode_censored(raw)
    return e.select(F.col("monitoring_location_identifier").alias("site_id"),
                    F.col("activity_start_date").alias("sample_date"),
                    F.col("characteristic_name").alias("characteristic"), "value", "remark")


def remap_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows filed under the current id of moved or renamed stations."""
    r = lk.remap_stations(_t(spark, data_dir, "legacy_results"), _t(spark, data_dir, "station_aliases"))
    return r.select("agency", "station_id", "param", "start_date", "result_value")


def convert_sample_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """USGS results converted to the target code and unit where a conversion exists."""
    c = lk.convert_sample_units(_t(spark, data_dir, "nwis_samples"), _t(spark, data_dir, "unit_conversions"))
    return c.select("site_no", "sample_dt", "parm_cd", "remark_cd", "result_va")


def validate_temporal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """USGS sample times checked as H:m; invalid ones become missing."""
    s = _t(spark, data_dir, "nwis_samples")
    clock = clock_from_h_m("sample_tm")
    return s.select("site_no", "sample_dt", clock.alias("sample_time"),
                    F.when(F.col("sample_tm").isNotNull(), clock.isNotNull()).alias("valid_time"))


def normalise_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy HHMM start times as clock times and naive sample timestamps."""
    s = _t(spark, data_dir, "legacy_results")
    clock = clock_from_hhmm("start_time")
    ts = F.make_timestamp_ntz(F.year("start_date"), F.month("start_date"), F.dayofmonth("start_date"),
                              F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int"), F.lit(0))
    return s.select("station", "start_date", "start_time", clock.alias("sample_time"),
                    F.when(F.col("start_date").isNotNull() & clock.isNotNull(), ts).alias("sample_ts"))


def clip_period(spark: SparkSession, data_dir: str, start_wy: int = 2008, end_wy: int = 2017,
                start_date=None, end_date=None) -> DataFrame:
    """Samples inside a trend period in water years (or strictly between two dates)."""
    s = _t(spark, data_dir, "nwis_samples")
    d = F.col("sample_dt")
    if start_date is not None and end_date is not None:
        s = s.filter((d > F.lit(start_date).cast("date")) & (d < F.lit(end_date).cast("date")))
    else:
        s = s.filter(d.between(F.make_date(F.lit(start_wy - 1), F.lit(10), F.lit(1)),
                               F.make_date(F.lit(end_wy), F.lit(9), F.lit(30))))
    return s.select("site_no", "sample_dt", "parm_cd", "remark_cd", "result_va")


def name_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis names (fraction + characteristic) and their column-name form per crosswalk row."""
    x = _t(spark, data_dir, "crosswalk")
    name = analysis_name("characteristic_name", "sample_fraction")
    return x.select("parm_cd", "characteristic_name", "sample_fraction", name.alias("analysis_name"),
                    column_name(name).alias("column_name"))


# Short report names by parameter code.
SHORT_NAMES = {600: "TN", 630: "NO23", 625: "TKN", 665: "TP", 666: "DP", 667: "PP", 530: "TSS", 610: "NH4",
               99220: "Cl"}


def label_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels and short names for the crosswalk's analyses."""
    x = _t(spark, data_dir, "crosswalk")
    name = analysis_name("characteristic_name", "sample_fraction")
    short = F.create_map(*[v for k, s in SHORT_NAMES.items() for v in (F.lit(k), F.lit(s))])
    return x.select("parm_cd", name.alias("analysis_name"), report_label(name).alias("label"),
                    short[F.col("parm_cd")].alias("short"))


def code_to_analyte(spark: SparkSession, data_dir: str) -> DataFrame:
    """USGS results with the analyte triple of their code."""
    j = lk.code_to_analyte(_t(spark, data_dir, "nwis_samples"), _t(spark, data_dir, "crosswalk"))
    return j.select("site_no", "sample_dt", "parm_cd", "result_va", "characteristic", "fraction", "unit")


def analyte_to_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal results with the five-character code of their analyte triple."""
    j = lk.analyte_to_code(_t(spark, data_dir, "wqp_results"), _t(spark, data_dir, "crosswalk"))
    return j.select(F.col("monitoring_location_identifier").alias("site_id"),
                    F.col("activity_start_date").alias("sample_date"),
                    F.col("characteristic_name").alias("characteristic"),
                    F.coalesce(F.col("result_sample_fraction_text"), F.lit("")).alias("fraction"),
                    F.coalesce(F.col("result_measure_unit_code"), F.lit("")).alias("unit"), "parm_cd")


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sample codes and whether the crosswalk translates them."""
    return lk.crosswalk_coverage(_t(spark, data_dir, "nwis_samples"), _t(spark, data_dir, "crosswalk"))


def validate_crosswalk(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Crosswalk entries breaking its one-to-one promise; an empty result means valid."""
    bad = lk.validate_crosswalk(_t(spark, data_dir, "crosswalk"))
    found = bad.limit(1).count()
    report("validate_crosswalk", {"valid": found == 0})
    if found and fail:
        raise ValueError("crosswalk has repeated triples or codes")
    return bad


def translate_site_ids(spark: SparkSession, data_dir: str, gage: bool = False) -> DataFrame:
    """Portal results with the USGS site (or gage) number of their station."""
    j = lk.translate_site_ids(_t(spark, data_dir, "wqp_results"), _t(spark, data_dir, "sites"), gage)
    return j.select(F.col("monitoring_location_identifier").alias("site_id"),
                    F.col("activity_start_date").alias("sample_date"),
                    F.col("characteristic_name").alias("characteristic"), "usgs_id")


def attach_site_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal results with registry position and basin; every registry station appears."""
    j = lk.attach_site_info(_t(spark, data_dir, "wqp_results"), _t(spark, data_dir, "sites"))
    return j.select("station_code", F.col("monitoring_location_identifier").alias("site_id"),
                    F.col("activity_start_date").alias("sample_date"),
                    F.col("characteristic_name").alias("characteristic"),
                    F.col("result_measure_value").alias("value_text"),
                    "lat_dd", "long_dd", "huc8", "stream_name", "location")


def legacy2_to_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """State results of the alternate archive layout in the legacy archive layout."""
    return ob.legacy2_to_legacy(_t(spark, data_dir, "legacy2_results"), _t(spark, data_dir, "crosswalk"))


def legacy2_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """State results of the alternate archive layout in the common observation layout."""
    return ob.legacy2_to_observations(_t(spark, data_dir, "legacy2_results")).select(
        "site_id", "org", "sample_date", "sample_time", "media", "characteristic", "fraction", "unit", "result", "detection_limit")


def nwis_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """USGS samples in the common observation layout."""
    o = ob.nwis_to_observations(_t(spark, data_dir, "nwis_samples"), _t(spark, data_dir, "crosswalk"),
                                _t(spark, data_dir, "sites"))
    return o.select("site_id", "org", "sample_date", "sample_time", "tz", "media", "characteristic", "fraction",
                    "unit", "result", "detection_limit", "source_rank")


def legacy_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy archive rows in the common observation layout."""
    o = ob.legacy_to_observations(_t(spark, data_dir, "legacy_results"), _t(spark, data_dir, "crosswalk"),
                                  _t(spark, data_dir, "sites"))
    return o.select("site_id", "org", "sample_date", "sample_time", "characteristic", "fraction", "unit",
                    "result", "detection_limit", "source_rank")


UNION_COLUMNS = ("site_id", "sample_date", "sample_time", "media", "characteristic", "fraction", "unit", "result",
                 "detection_limit", "source_rank")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal, USGS and legacy rows in one observation table, in priority order."""
    xw, sites = _t(spark, data_dir, "crosswalk"), _t(spark, data_dir, "sites")
    u = ob.union_sources(ob.portal_to_observations(_t(spark, data_dir, "wqp_results")),
                         ob.nwis_to_observations(_t(spark, data_dir, "nwis_samples"), xw, sites),
                         ob.legacy_to_observations(_t(spark, data_dir, "legacy_results"), xw, sites))
    return u.select(*UNION_COLUMNS)


def _cleaned_observations(spark, data_dir) -> DataFrame:
    return ob.portal_to_observations(cl.clean_wqp(_t(spark, data_dir, "wqp_results")))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first cleaned portal observation per site, characteristic, fraction, day and media."""
    d = ob.dedupe_observations(_cleaned_observations(spark, data_dir))
    return d.select("site_id", "characteristic", "fraction", "sample_date", "media", "unit", "result",
                    "detection_limit", "retrieved_at")


def derive_particulate_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particulate phosphorus from paired total and dissolved phosphorus."""
    d = ob.derive_particulate_p(_cleaned_observations(spark, data_dir))
    return d.select("site_id", "sample_date", "media", "sample_time", "characteristic", "fraction", "unit",
                    "result", "detection_limit")


def derive_total_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total nitrogen from paired nitrate-plus-nitrite and Kjeldahl nitrogen."""
    d = ob.derive_total_n(_cleaned_observations(spark, data_dir))
    return d.select("site_id", "sample_date", "media", "characteristic", "fraction", "unit", "result",
                    "detection_limit")


def prune_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal rows whose characteristic-fraction pair is in the crosswalk vocabulary."""
    p = ob.prune_observations(_t(spark, data_dir, "wqp_results"), _t(spark, data_dir, "crosswalk"),
                              "characteristic_name", "result_sample_fraction_text")
    return p.select(F.col("monitoring_location_identifier").alias("site_id"),
                    F.col("activity_start_date").alias("sample_date"),
                    F.col("characteristic_name").alias("characteristic"),
                    F.col("result_sample_fraction_text").alias("fraction"),
                    F.col("result_measure_unit_code").alias("unit"),
                    F.col("result_measure_value").alias("value_text"))


def observation_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct analyte triples in the portal results, with row and site counts."""
    r = _t(spark, data_dir, "wqp_results")
    return (r.groupBy(F.col("characteristic_name").alias("characteristic"),
                      F.col("result_sample_fraction_text").alias("fraction"),
                      F.col("result_measure_unit_code").alias("unit"))
            .agg(F.count("*").alias("n_rows"), F.countDistinct("monitoring_location_identifier").alias("n_sites")))


def sort_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal results numbered in chronological order within each site."""
    r = _t(spark, data_dir, "wqp_results").select(
        F.col("monitoring_location_identifier").alias("site_id"), F.col("activity_start_date").alias("sample_date"),
        F.col("activity_start_time").alias("sample_time"), "retrieved_at", "activity_identifier",
        F.col("characteristic_name").alias("characteristic"), F.col("result_measure_value").alias("value_text"))
    order = ("sample_date", "sample_time", "retrieved_at", "activity_identifier", "characteristic", "value_text")
    s = ob.sequence_within(r, "site_id", order)
    return s.select("site_id", "seq", "sample_date", "sample_time", "characteristic", "value_text")


def censor_limits(spark: SparkSession, data_dir: str, quantile: float | None = None) -> DataFrame:
    """Common detection limit per site and analyte."""
    obs = cleaned_portal_values(_t(spark, data_dir, "wqp_results"))
    return cen.censor_limits(obs, quantile)


def cull_high_limits(spark: SparkSession, data_dir: str, quantile: float = 0.7) -> DataFrame:
    """Portal rows without a limit above their group's common limit."""
    obs = cleaned_portal_values(_t(spark, data_dir, "wqp_results"))
    c = cen.cull_high_limits(obs, cen.censor_limits(obs, quantile))
    return c.select("site_id", "characteristic", "fraction", "unit", "sample_date", "result", "detection_limit")


def recensor(spark: SparkSession, data_dir: str, quantile: float = 0.7, fill_nondetects: bool = False) -> DataFrame:
    """Portal results raised to and flagged at their group's common limit."""
    obs = cleaned_portal_values(_t(spark, data_dir, "wqp_results"))
    r = cen.recensor(cen.with_common_limit(obs, cen.censor_limits(obs, quantile)), fill_nondetects=fill_nondetects)
    return r.select("site_id", "characteristic", "fraction", "unit", "sample_date", "value", "flag")


def drop_sparse_analytes(spark: SparkSession, data_dir: str, count: int = 50, censorship: float = 0.5) -> DataFrame:
    """Site analytes with enough values and a low enough censored share."""
    raw = _t(spark, data_dir, "wqp_results").select(
        F.col("monitoring_location_identifier").alias("site_id"), F.col("characteristic_name").alias("characteristic"),
        F.col("result_sample_fraction_text").alias("fraction"),
        parse_number("result_measure_value").alias("result"), F.col("detection_limit_value").alias("detection_limit"))
    return cen.drop_sparse_analytes(cen.encode_censored(raw), count=count, censorship=censorship)


HARMONISED_COLUMNS = UNION_COLUMNS


def harmonised_sources(spark: SparkSession, data_dir: str) -> dict:
    """The three sources screened, cleaned and mapped, restricted to registry stations."""
    xw, sites = _t(spark, data_dir, "crosswalk"), _t(spark, data_dir, "sites")
    raw = _t(spark, data_dir, "wqp_results")
    portal = cl.clean_wqp(cl.screen_wqp(raw).filter(cl.value_text_is_numeric_or_empty()))
    portal = ob.portal_to_observations(portal)
    registry = lk.registry_ids(sites).select(F.col("station_id").alias("site_id"))
    portal = portal.join(registry, "site_id", "left_semi")
    samples = lk.convert_sample_units(cl.recode_parameters(cl.screen_nwis(_t(spark, data_dir, "nwis_samples")),
                                                           as_text=False),
                                      _t(spark, data_dir, "unit_conversions"))
    usgs = ob.nwis_to_observations(samples, xw, sites)
    legacy = lk.remap_stations(_t(spark, data_dir, "legacy_results"), _t(spark, data_dir, "station_aliases"),
                               out="station_remapped")
    legacy = ob.legacy_to_observations(legacy, xw, sites, station="station_remapped")
    return {"portal": portal, "usgs": usgs, "legacy": legacy}


def _deduped_by_nutrient(union: DataFrame) -> DataFrame:
    """Deduplicated rows with the derived nutrient they may be a part of.

    The nutrient follows from the characteristic, so the groups stay the same.  As the first key it also puts the rows in
    the order in which a table partitioned by it is written.
    """
    return ob.dedupe_observations(union.withColumn("nutrient", ob.derived_nutrient()), ("nutrient", *ob.DEDUPE_KEY))


def harmonise_frame(spark: SparkSession, data_dir: str, deduped: DataFrame | None = None) -> DataFrame:
    """The harmonised observation plan (without writing)."""
    if deduped is None:
        src = harmonised_sources(spark, data_dir)
        deduped = _deduped_by_nutrient(ob.union_sources(src["portal"], src["usgs"], src["legacy"]))
    derived = (ob.derive_particulate_p(deduped.where("nutrient = 'phosphorus'"))
               .unionByName(ob.derive_total_n(deduped.where("nutrient = 'nitrogen'")))
               .withColumn("source_rank", F.lit(ob.DERIVED)))
    allrows = deduped.select(*HARMONISED_COLUMNS).unionByName(derived.select(*HARMONISED_COLUMNS))
    return ob.prune_observations(allrows, _t(spark, data_dir, "crosswalk"), normalise_fraction=True)


def _rank_counts():
    names = {ob.PORTAL: "portal", ob.USGS: "usgs", ob.LEGACY: "legacy", ob.DERIVED: "derived"}
    return [F.count(F.when(F.col("source_rank") == r, 1)).alias(n) for r, n in names.items()]


def harmonise_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sources into one cleaned, deduplicated observation table with derived nutrients; store it.

    The deduplicated rows are written once and read back, so the two pairing
    self-joins and the final union start from stored files rather than from the
    raw sources.  They are partitioned by derived nutrient, so each pairing reads
    only rows that it may use.  Row counts per source are observed while the tables are
    written, without extra passes.  Each run replaces the stored table
    ``observations`` from the raw sources, so derived rows are never doubled.
    """
    src = harmonised_sources(spark, data_dir)
    mapped, stored = Observation("mapped"), Observation("stored")
    union = ob.union_sources(src["portal"], src["usgs"], src["legacy"]).observe(mapped, *_rank_counts())
    with scratch_tables(spark) as scratch:
        deduped = scratch(_deduped_by_nutrient(union), "deduped", partition_by="nutrient")
        out = publish(spark, harmonise_frame(spark, data_dir, deduped).select(*HARMONISED_COLUMNS).observe(
            stored, *_rank_counts()), "observations")
    report("harmonise_observations", {**{f"mapped_{k}": v for k, v in mapped.get.items()},
                                      **{f"stored_{k}": v for k, v in stored.get.items()}})
    return out


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the sources agree where they report the same analyte at the same site on the same day."""
    src = harmonised_sources(spark, data_dir)
    return source_differences(ob.union_sources(src["portal"], src["usgs"], src["legacy"]))
