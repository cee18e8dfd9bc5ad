"""Model-input and value/flag matrices, and the legacy back-fill of the model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wqflow.operators import agreement as ag
from wqflow.operators import legacy as lg
from wqflow.operators import matrices as mx
from wqflow.sources import tables as T
from wqflow.sources.sinks import publish, report, scratch_tables, store


def _t(spark, data_dir, name):
    return T.read_table(spark, data_dir, name)


def model_input(spark: SparkSession, data_dir: str, remarks: str = "first") -> DataFrame:
    """The long model-input matrix built from the portal results."""
    return mx.pivot_model_input(_t(spark, data_dir, "wqp_results"), _t(spark, data_dir, "crosswalk"),
                                _t(spark, data_dir, "sites"), remarks)


def pivot_model_input(spark: SparkSession, data_dir: str, remarks: str = "first") -> DataFrame:
    """Per gage, day and code: the first non-missing value and its censoring remark."""
    return model_input(spark, data_dir, remarks)


def pivot_values_flags(spark: SparkSession, data_dir: str, quantile: float = 0.7) -> DataFrame:
    """Per site, day and analysis name: the first re-censored value and its flag."""
    return mx.pivot_values_flags(_t(spark, data_dir, "wqp_results"), quantile)


def align_wide_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed column set of the wide model-input matrix."""
    return mx.align_wide_schema(model_input(spark, data_dir))


def build_matrices(spark: SparkSession, data_dir: str, quantile: float = 0.7) -> DataFrame:
    """Store the value/flag matrix and the model-input matrix (wide), and return both long.

    The wide column sets come from the distinct names present, so each pivot is
    given its values explicitly and needs no extra pass over the data.
    """
    values = store(spark, mx.pivot_values_flags(_t(spark, data_dir, "wqp_results"), quantile), "values_long")
    model = store(spark, model_input(spark, data_dir), "model_input_long")
    names = mx.distinct_names(values, "analysis_name")
    codes = mx.distinct_names(model, "parm_cd")
    labels = mx.distinct_labels(names)
    names = [labels[n] for n in names]
    renamed = {name: label for name, label in labels.items() if label != name}
    labelled = values.replace(renamed, subset="analysis_name") if renamed else values
    publish(spark, mx.to_wide(labelled, ["site_id", "sample_date"], "analysis_name", {"v": "value", "f": "flag"}, names)
            .withColumnsRenamed({f"v{n}": n for n in names}),
            "values_flags_wide")
    publish(spark, mx.to_wide(model, ["gage", "sample_date"], "parm_cd", {"p": "value", "r": "remark"}, codes),
            "model_input_wide")
    v = values.select(F.lit("values").alias("matrix"), F.col("site_id").alias("id"), "sample_date",
                      F.col("analysis_name").alias("name"), "value",
                      F.when(F.col("flag"), "true").otherwise("false").alias("mark"))
    m = model.select(F.lit("model").alias("matrix"), F.col("gage").alias("id"), "sample_date",
                     F.col("parm_cd").alias("name"), "value", F.col("remark").alias("mark"))
    return v.unionByName(m)


def _rekeyed(spark, data_dir) -> DataFrame:
    return lg.rekeyed_legacy(_t(spark, data_dir, "legacy_results"), _t(spark, data_dir, "sites"),
                             _t(spark, data_dir, "station_aliases"))


def legacy_to_gage(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-program legacy rows at gages, plus rows re-keyed from sampling sites to their gage."""
    return lg.legacy_to_gage(_t(spark, data_dir, "legacy_results"), _t(spark, data_dir, "sites"))


def recover_mislabelled_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows under blank-for-hyphen station codes or retired aliases, re-keyed to the gage."""
    return lg.recover_mislabelled_stations(_t(spark, data_dir, "legacy_results"), _t(spark, data_dir, "sites"),
                                           _t(spark, data_dir, "station_aliases"))


def legacy_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-keyed legacy rows of the back-fill codes where the modern matrix has no value."""
    return lg.legacy_gap_rows(_rekeyed(spark, data_dir), model_input(spark, data_dir))


def pivot_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first legacy gap value per gage, day and code."""
    return lg.pivot_legacy(legacy_gap_rows(spark, data_dir))


def fill_legacy_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy values with total nitrogen filled and particulate phosphorus recomputed."""
    return lg.fill_legacy_nutrients(pivot_legacy(spark, data_dir))


def merge_legacy_modern(spark: SparkSession, data_dir: str, merge: str = "row") -> DataFrame:
    """Legacy and modern model input merged to one set of values per gage-day."""
    modern = store(spark, model_input(spark, data_dir), "model_input_modern")
    legacy = lg.fill_legacy_nutrients(lg.pivot_legacy(lg.legacy_gap_rows(_rekeyed(spark, data_dir), modern)))
    return lg.merge_legacy_modern(legacy, modern, merge)


def overlapping_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gage-days present in both the filled legacy values and the modern model input."""
    modern = store(spark, model_input(spark, data_dir), "model_input_modern")
    legacy = lg.fill_legacy_nutrients(lg.pivot_legacy(lg.legacy_gap_rows(_rekeyed(spark, data_dir), modern)))
    return lg.overlapping_site_days(legacy, modern)


def backfill_legacy(spark: SparkSession, data_dir: str, merge: str = "row") -> DataFrame:
    """Back-fill the model input with legacy data and store the merged table.

    The modern matrix is written first and reused by the gap test, the merge and
    the overlap report.  Rows are counted while the tables are written.
    """
    staged, gap, stored = Observation("staged"), Observation("gap"), Observation("merged")
    rows = F.count("*").alias("rows")
    with scratch_tables(spark) as scratch:
        modern = scratch(model_input(spark, data_dir), "modern")
        rekeyed = scratch(_rekeyed(spark, data_dir).observe(staged, rows), "rekeyed")
        gaps = lg.legacy_gap_rows(rekeyed, modern).observe(gap, rows)
        legacy = scratch(lg.fill_legacy_nutrients(lg.pivot_legacy(gaps)), "filled")
        merged = publish(spark, lg.merge_legacy_modern(legacy, modern, merge).observe(stored, rows), "model_input")
        overlap = lg.overlapping_site_days(legacy, modern).count()
    report("backfill_legacy", {"staged_legacy_rows": staged.get["rows"], "gap_rows": gap.get["rows"],
                               "overlapping_gage_days": overlap, "merged_rows": stored.get["rows"]})
    return merged


def assess_model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which gage and parameter series have enough samples, values and daily flow for the load model."""
    return ag.assess_series(model_input(spark, data_dir), T.read_daily_series(_t(spark, data_dir, "daily_flow")))


def conform_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the archive's values to the columns of the model-input matrix, store them, and list each column's fate.

    The column set is that of the whole model input, one column per parameter code, so it is small enough to plan with.
    """
    modern = store(spark, model_input(spark, data_dir), "model_input_modern")
    columns = store(spark, mx.align_wide_schema(modern), "model_input_columns")
    archive = store(spark, lg.pivot_legacy(lg.legacy_gap_rows(_rekeyed(spark, data_dir), modern)), "archive_values")
    stored = [(r["column_name"], r["column_type"]) for r in columns.orderBy("position").collect()]
    codes = [name[1:] for name, kind in stored if kind == "double"]
    days = archive.withColumnsRenamed({"gage_id": "gage", "start_date": "sample_date"})
    wide = mx.to_wide(days, ["gage", "sample_date"], "parm_cd", {"p": "value"}, codes)
    publish(spark, mx.conform_columns(wide, stored), "archive_matrix")
    return mx.column_actions(archive, {"gage_id": "gage", "start_date": "sample_date"}, "parm_cd", "p", columns)
