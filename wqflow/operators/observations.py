"""The common observation layout: source mapping, union, dedupe, derived nutrients and pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wqflow.functions.times import clock_from_hhmm
from wqflow.session import storage_root
from wqflow.functions.values import nulls_last, parse_number
from wqflow.operators.censoring import split_censored
from wqflow.operators.lookup import code_to_analyte
from wqflow.sources.tables import STATION_PREFIX, normalised_crosswalk

OBS_COLUMNS = ("site_id", "org", "sample_date", "sample_time", "tz", "media", "characteristic",
               "fraction", "unit", "result", "detection_limit", "source_rank", "retrieved_at",
               "activity_id", "value_text")

# Source precedence: portal results, USGS samples, legacy archive, then derived rows.
PORTAL, USGS, LEGACY, DERIVED = 0, 1, 2, 3

TN_NAME = "Nitrogen, mixed forms (NH3), (NH4), organic, (NO2) and (NO3)"
NO23_NAME = "Inorganic nitrogen (nitrate and nitrite)"
TKN_NAME = "Kjeldahl nitrogen"
SSC_NAME = "Suspended Sediment Concentration (SSC)"


def portal_to_observations(results: DataFrame) -> DataFrame:
    """Portal results in the observation layout; the value text is parsed, the limit copied."""
    return results.select(
        F.col("monitoring_location_identifier").alias("site_id"),
        F.col("organization_identifier").alias("org"),
        F.col("activity_start_date").alias("sample_date"),
        F.col("activity_start_time").alias("sample_time"),
        F.col("activity_start_time_zone").alias("tz"),
        F.col("activity_media_name").alias("media"),
        F.col("characteristic_name").alias("characteristic"),
        F.col("result_sample_fraction_text").alias("fraction"),
        F.col("result_measure_unit_code").alias("unit"),
        parse_number("result_measure_value").alias("result"),
        F.col("detection_limit_value").alias("detection_limit"),
        F.lit(PORTAL).alias("source_rank"),
        F.col("retrieved_at"),
        F.col("activity_identifier").alias("activity_id"),
        F.col("result_measure_value").alias("value_text"),
    )


def _station_by_usgs_code(sites: DataFrame, prefix: str) -> DataFrame:
    return sites.filter(F.col("usgs_code").isNotNull()).select(
        F.col("usgs_code").alias("__usgs"),
        F.concat(F.lit(prefix), F.col("station_code")).alias("site_id"))


def nwis_to_observations(samples: DataFrame, crosswalk: DataFrame, sites: DataFrame,
                         prefix: str = STATION_PREFIX) -> DataFrame:
    """USGS samples at registry sites in the observation layout.

    Censoring is split on '<', the analyte triple comes from the crosswalk (a code
    listed twice gives two rows), and the USGS site becomes the prefixed station id.
    Rows whose time is the text 'NaT' are dropped; media stays missing.
    """
    s = samples.filter(~F.coalesce(F.col("sample_tm") == "NaT", F.lit(False)))
    s = s.join(_station_by_usgs_code(sites, prefix), F.col("site_no") == F.col("__usgs"), "inner")
    s = code_to_analyte(split_censored(s, "result_va", "remark_cd", ("<",)), crosswalk)
    return s.select(
        "site_id", F.col("agency_cd").alias("org"), F.col("sample_dt").alias("sample_date"),
        F.col("sample_tm").alias("sample_time"), F.col("sample_start_time_datum_cd").alias("tz"),
        F.lit(None).cast("string").alias("media"), "characteristic", "fraction", "unit",
        "result", "detection_limit", F.lit(USGS).alias("source_rank"), "retrieved_at",
        F.lit(None).cast("string").alias("activity_id"),
        F.lit(None).cast("string").alias("value_text"),
    )


LEGACY_CENSOR_CODES = ("K", "U", "M")


def legacy_to_observations(legacy: DataFrame, crosswalk: DataFrame, sites: DataFrame,
                           station: str = "station", prefix: str = STATION_PREFIX) -> DataFrame:
    """Legacy archive rows at registry USGS sites in the observation layout.

    Remarks K, U and M mark a value censored at the given number.  HHMM start
    times become 'HH:mm:00'.
    """
    s = legacy.join(_station_by_usgs_code(sites, prefix), F.trim(F.col(station)) == F.col("__usgs"), "inner")
    s = s.withColumn("__value", parse_number("result_value"))
    s = split_censored(s, "__value", "remark", LEGACY_CENSOR_CODES)
    s = code_to_analyte(s, crosswalk, "param")
    return s.select(
        "site_id", F.col("agency").alias("org"), F.col("start_date").alias("sample_date"),
        clock_from_hhmm("start_time", with_seconds=True).alias("sample_time"),
        F.lit(None).cast("string").alias("tz"), F.lit(None).cast("string").alias("media"),
        "characteristic", "fraction", "unit", "result", "detection_limit",
        F.lit(LEGACY).alias("source_rank"), F.lit(None).cast("timestamp").alias("retrieved_at"),
        F.lit(None).cast("string").alias("activity_id"), F.col("result_value").alias("value_text"),
    )


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union by column name in priority order; columns missing from a source are NULL."""
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


DEDUPE_KEY = ("site_id", "characteristic", "fraction", "sample_date", "media")


def first_by(df: DataFrame, key, order_cols, payload=None) -> DataFrame:
    """The first row per key under an ascending, NULLs-last order of ``order_cols``.

    A grouped ``min_by`` is a hash aggregate with a map-side partial step, so a
    hot key is reduced before the shuffle instead of being sorted in one task.
    NULL keys form their own group.
    """
    key = list(key)
    payload = [c for c in (payload or df.columns) if c not in key]
    # The remaining payload columns break full ties, so the pick never depends on row order.
    order = list(order_cols) + [c for c in payload if c not in order_cols]
    picked = F.min_by(F.struct(*payload), nulls_last(*order)).alias("__first")
    return df.groupBy(*key).agg(picked).select(*key, "__first.*")


def dedupe_observations(obs: DataFrame, key=DEDUPE_KEY, order_cols=None) -> DataFrame:
    """Keep the first observation per site, characteristic, fraction, day and media.

    First means smallest by source rank, export time, activity id, time, unit,
    value text, limit and result (NULLs last).  Time and unit are not in the key.
    """
    order_cols = order_cols or ("source_rank", "retrieved_at", "activity_id", "sample_time", "unit",
                                "value_text", "detection_limit", "result")
    order_cols = [c for c in order_cols if c in obs.columns]
    return first_by(obs, key, order_cols)


def derived_nutrient() -> Column:
    """The derived nutrient that a row may be a part of: 'phosphorus', 'nitrogen' or, for all other rows, 'none'."""
    name = F.col("characteristic")
    return F.when(name == "Phosphorus", "phosphorus").when(name.isin(NO23_NAME, TKN_NAME), "nitrogen").otherwise("none")


PAIR_KEY = ("site_id", "sample_date", "media", "unit")


def _pair(left: DataFrame, right: DataFrame, key=PAIR_KEY, null_safe=("media",)) -> DataFrame:
    """Inner self-join on the pairing key; only the ``null_safe`` columns match NULL to NULL."""
    cond = None
    for k in key:
        lc, rc = F.col(f"l.{k}"), F.col(f"r.{k}")
        c = lc.eqNullSafe(rc) if k in null_safe else lc == rc
        cond = c if cond is None else cond & c
    return left.alias("l").join(right.alias("r"), cond, "inner")


def derive_particulate_p(obs: DataFrame, censor_limit: float = 0.01) -> DataFrame:
    """Particulate phosphorus = total - dissolved, paired on site, day, media and unit.

    A missing or small difference (below ``censor_limit``) is a non-detect at that
    limit.  Time and organisation come from the total-phosphorus row.
    """
    tp = obs.filter((F.col("characteristic") == "Phosphorus") & (F.col("fraction") == "Total"))
    dp = obs.filter((F.col("characteristic") == "Phosphorus") & (F.col("fraction") == "Dissolved"))
    d = F.col("l.result") - F.col("r.result")
    small = d.isNull() | (d < censor_limit)
    cols = [F.col(f"l.{k}").alias(k) for k in ("site_id", "sample_date", "media", "sample_time")]
    if "org" in obs.columns:
        cols.append(F.col("l.org").alias("org"))
    return _pair(tp, dp).select(
        *cols,
        F.lit("Phosphorus").alias("characteristic"), F.lit("Suspended").alias("fraction"),
        F.lit("mg/l as P").alias("unit"),
        F.when(~small, d).alias("result"),
        F.when(small, F.lit(censor_limit)).alias("detection_limit"),
    )


def derive_total_n(obs: DataFrame) -> DataFrame:
    """Total nitrogen = nitrate-plus-nitrite + Kjeldahl nitrogen, paired on site, day, media and unit.

    Any fraction pairs with any other, so several fractions multiply rows.
    """
    no23 = obs.filter(F.col("characteristic") == NO23_NAME)
    tkn = obs.filter(F.col("characteristic") == TKN_NAME)
    cols = [F.col(f"l.{k}").alias(k) for k in ("site_id", "sample_date", "media", "sample_time")]
    if "org" in obs.columns:
        cols.append(F.col("l.org").alias("org"))
    return _pair(no23, tkn).select(
        *cols,
        F.lit(TN_NAME).alias("characteristic"), F.lit("Total").alias("fraction"), F.lit("mg/l").alias("unit"),
        (F.col("l.result") + F.col("r.result")).alias("result"),
        F.lit(None).cast("double").alias("detection_limit"),
    )


def prune_observations(obs: DataFrame, crosswalk: DataFrame, characteristic: str = "characteristic",
                       fraction: str = "fraction", normalise_fraction: bool = False) -> DataFrame:
    """Delete rows with no characteristic, suspended-sediment rows, and pairs outside the vocabulary.

    A (characteristic, fraction) pair is in the vocabulary when the crosswalk lists
    it exactly, or when either fraction is NULL and the characteristic matches.
    """
    if normalise_fraction:
        vocab = normalised_crosswalk(crosswalk).select("xw_characteristic", "xw_fraction")
    else:
        vocab = crosswalk.select(F.col("characteristic_name").alias("xw_characteristic"),
                                 F.col("sample_fraction").alias("xw_fraction"))
    vocab = vocab.distinct()
    cond = ((F.col(characteristic) == F.col("xw_characteristic"))
            & ((F.col(fraction) == F.col("xw_fraction")) | F.col(fraction).isNull()
               | F.col("xw_fraction").isNull()))
    kept = obs.filter(F.col(characteristic).isNotNull() & (F.col(characteristic) != SSC_NAME))
    return kept.join(vocab, cond, "left_semi")


def sequence_within(df: DataFrame, key: str, order_cols, seq: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``key`` in the given (NULLs-last) order.

    A window partitioned by the key would put a hot key in one task.  Instead the
    rows are range-partitioned on (key, order), so a hot key spreads over many
    tasks; each task numbers its rows, and a small per-(partition, key) count table
    supplies the offset of every partition's run within its key.
    """
    order = [F.col(key)]
    for c in order_cols:
        order += [F.col(c).isNull(), F.col(c)]
    # As many ranges as the session's shuffle partitions (the setting sized to the data), and at least one per core.
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    # Pin the numbering: both branches below must see the same ids, also after a retry.
    storage_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    runs = numbered.groupBy(key, "__pid").agg(F.min("__mid").alias("__start"), F.count("*").alias("__n"))
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    runs = runs.select(F.col(key).alias("__key"), F.col("__pid").alias("__run"), "__start", "__offset")
    return (numbered.join(runs, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__pid") == F.col("__run")), "inner")
            .withColumn(seq, F.col("__mid") - F.col("__start") + F.col("__offset") + 1)
            .drop("__pid", "__mid", "__start", "__offset", "__key", "__run"))


def compact_clock(text: str) -> Column:
    """'HH:mm:ss' as the legacy HMM text, without hour 0: '09:00:00' -> '900', '00:05:00' -> '05'; else NULL."""
    hour = F.substring(text, 1, 2).try_cast("int")
    valid = F.col(text).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    return F.when(valid, F.concat(F.when(hour > 0, hour.cast("string")).otherwise(""), F.substring(text, 4, 2)))


def legacy2_to_legacy(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Results of the alternate archive layout in the legacy archive layout.

    The result is the censored one, the code comes from the exact (analyte, fraction,
    units) triple, where NULL equals '', and the clock time is compacted to HMM.  A
    triple with two codes gives two rows, an unknown one a row without a code.
    """
    names = {"characteristic_name": "analyte", "sample_fraction": "fraction", "measure_unit": "units"}
    xw = crosswalk.select("parm_cd", *[F.coalesce(F.col(c), F.lit("")).alias(f"__{c}") for c in names])
    same = [F.coalesce(F.col(own), F.lit("")) == F.col(f"__{c}") for c, own in names.items()]
    return df.join(xw, same, "left").select(
        F.col("station_code").alias("station"), "parm_cd", F.col("startdate").alias("start_date"),
        compact_clock("starttime").alias("start_time"), F.col("censored_result").alias("result"), "remark")


def legacy2_to_observations(df: DataFrame) -> DataFrame:
    """Legacy layout 2 mapped directly into the observation layout (value and reporting limit kept apart)."""
    return df.select(
        F.col("station_code").alias("site_id"), F.col("monitoring_program").alias("org"),
        F.col("startdate").alias("sample_date"), F.col("starttime").alias("sample_time"),
        F.lit(None).cast("string").alias("tz"), F.col("medium").alias("media"),
        F.col("analyte").alias("characteristic"), F.col("fraction"), F.col("units").alias("unit"),
        F.col("result_value").alias("result"), F.col("reporting_limit").alias("detection_limit"),
        F.lit(LEGACY).alias("source_rank"), F.lit(None).cast("timestamp").alias("retrieved_at"),
        F.lit(None).cast("string").alias("activity_id"), F.lit(None).cast("string").alias("value_text"))
