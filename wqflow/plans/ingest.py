"""Reading, screening and storing the raw sources; readers of the registry, network and load tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wqflow.functions.values import five_digit_code, parse_number
from wqflow.operators.clean import NWIS_CODES, screen_nwis, screen_wqp, value_text_is_numeric_or_empty
from wqflow.sources import tables as T
from wqflow.sources.sinks import publish, report


def _typed_columns() -> list[Column]:
    """Columns of the typed results table."""
    return [
        F.col("monitoring_location_identifier").alias("site_id"), F.col("organization_identifier").alias("org"),
        F.col("activity_identifier").alias("activity_id"), F.col("activity_start_date").alias("sample_date"),
        F.col("activity_start_time").alias("sample_time"), F.col("activity_start_time_zone").alias("tz"),
        F.col("activity_media_name").alias("media"), F.col("characteristic_name").alias("characteristic"),
        F.col("result_sample_fraction_text").alias("fraction"), F.col("result_measure_unit_code").alias("unit"),
        parse_number("result_measure_value").alias("result"), F.col("detection_limit_value").alias("detection_limit"),
        F.col("retrieved_at")]


def ingest_wqp_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen portal results, store them typed, and quarantine rows whose value text is not a number.

    Source and result are read and written once: ``wqp_results`` is stored with its quarantined rows as a partition of
    their own, which has the reason and the value text.  Only the good rows are returned.
    """
    seen, stored = Observation("read"), Observation("stored")
    rows = F.count("*").alias("rows")
    screened = screen_wqp(T.read_table(spark, data_dir, "wqp_results").observe(seen, rows))
    reason = F.when(~value_text_is_numeric_or_empty(), "value text is not a number").alias("quarantine_reason")
    typed = screened.select(*_typed_columns(), F.col("result_measure_value").alias("value_text"), reason).observe(
        stored, rows, F.count("quarantine_reason").alias("quarantined"))
    table = publish(spark, typed, "wqp_results", partition_by="quarantine_reason")
    n_read, n_stored, quarantined = seen.get["rows"], stored.get["rows"], stored.get["quarantined"]
    report("ingest_wqp_results", {"read": n_read, "screened_out": n_read - n_stored,
                                  "quarantined": quarantined, "kept": n_stored - quarantined})
    return table.where("quarantine_reason is null").drop("value_text", "quarantine_reason")


def ingest_nwis_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep surface-water samples of the listed codes with a date, and store them typed.

    Drop counts are observed while the table is written.
    """
    medium = F.coalesce(F.col("medium_cd") == "WS", F.lit(False))
    code = F.coalesce(F.col("parm_cd").isin(*NWIS_CODES), F.lit(False))
    seen = Observation("nwis_screen")
    raw = T.read_table(spark, data_dir, "nwis_samples").observe(
        seen, F.count("*").alias("read"), F.count(F.when(~medium, 1)).alias("dropped_medium"),
        F.count(F.when(medium & ~code, 1)).alias("dropped_code"),
        F.count(F.when(medium & code & F.col("sample_dt").isNull(), 1)).alias("dropped_date"))
    typed = screen_nwis(raw).select(
        "site_no", "sample_dt", "sample_tm", F.col("sample_start_time_datum_cd").alias("tz"),
        five_digit_code("parm_cd").alias("parm_cd"), "remark_cd", "result_va", "retrieved_at")
    out = publish(spark, typed, "nwis_samples")
    report("ingest_nwis_samples", dict(seen.get))
    return out


def legacy_typed(raw: DataFrame) -> DataFrame:
    """The legacy archive trimmed and typed (all rows)."""
    t = F.trim(F.col("start_time"))
    return raw.select(
        "agency", F.trim(F.col("station")).alias("station"), five_digit_code("param").alias("parm_cd"),
        "start_date", F.when(t != "", t).alias("start_time"), "end_date",
        parse_number("result_value").alias("result"), "remark")


def ingest_legacy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and type the legacy archive; keep rows with a numeric result and a start date."""
    seen = Observation("legacy_screen")
    typed = legacy_typed(T.read_table(spark, data_dir, "legacy_results")).observe(
        seen, F.count("*").alias("read"), F.count(F.when(F.col("result").isNull(), 1)).alias("dropped_no_result"),
        F.count(F.when(F.col("result").isNotNull() & F.col("start_date").isNull(), 1)).alias("dropped_no_date"))
    out = publish(spark, typed.filter(F.col("result").isNotNull() & F.col("start_date").isNotNull()), "legacy_staged")
    report("ingest_legacy_archive", dict(seen.get))
    return out


def read_site_registry(spark: SparkSession, data_dir: str, gaged_only: bool = False) -> DataFrame:
    """The station registry with the prefixed station id."""
    return T.read_site_registry(T.read_table(spark, data_dir, "sites"), gaged_only)


def read_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network members with their river-and-location label."""
    return T.read_network(T.read_table(spark, data_dir, "gage_network"))


def read_daily_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily flow and concentrations per gage-day for a date range."""
    return T.read_daily_series(T.read_table(spark, data_dir, "daily_flow"), start, end)


def read_annual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide annual-load table as long (site, year, code, measure, value) rows."""
    return T.read_annual_loads(T.read_table(spark, data_dir, "annual_loads"))


def archive_annual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store annual kg loads with a unit column, partitioned by parameter, and read them back."""
    long = (T.read_annual_loads(T.read_table(spark, data_dir, "annual_loads"))
            .filter(F.col("measure") == "kg")
            .select("site_no", "year", "parameter_cd", "value", F.lit("kg").alias("unit")))
    seen = Observation("annual_load_archive")
    back = publish(spark, long.observe(seen, F.count("*").alias("rows")), "annual_load_archive", partition_by="parameter_cd")
    written, read = seen.get["rows"], back.count()
    report("archive_annual_loads", {"written": written, "read_back": read})
    if written != read:
        raise RuntimeError(f"archive round trip lost rows: wrote {written}, read {read}")
    return back


def screen_wqp_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal results that pass the water-sample screen (media 'Water', no field measurement, not 'ND')."""
    return screen_wqp(T.read_table(spark, data_dir, "wqp_results")).select(
        F.col("monitoring_location_identifier").alias("site_id"), F.col("activity_identifier").alias("activity_id"),
        F.col("activity_type_code").alias("activity_type"), F.col("activity_media_name").alias("media"),
        F.col("activity_start_date").alias("sample_date"), F.col("characteristic_name").alias("characteristic"),
        F.col("result_measure_value").alias("value_text"))


def screen_nwis_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """USGS samples of surface water, of the listed codes, with a sample date."""
    return screen_nwis(T.read_table(spark, data_dir, "nwis_samples")).select(
        "site_no", "sample_dt", "medium_cd", "parm_cd", "remark_cd", "result_va")
