"""The streaming upsert gives one current row per result key, whatever the batching or restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from wqflow.streaming.upsert import PARTS, PROGRESS, read_current, replaced_parts, run_upsert

import builders as B


def _exports(spark, folder):
    """Made-up export files: four batches with repeats, corrections, ties and a late row."""
    t0 = dt.datetime(2001, 1, 1)
    batches = [
        [{"activity_identifier": "A", "result_measure_value": "1", "retrieved_at": t0},
         {"activity_identifier": "B", "result_measure_value": "5", "retrieved_at": t0}],
        # an exact repeat, a correction of A and a tie on export time for B
        [{"activity_identifier": "A", "result_measure_value": "1", "retrieved_at": t0},
         {"activity_identifier": "A", "result_measure_value": "2", "retrieved_at": t0 + dt.timedelta(days=1)},
         {"activity_identifier": "B", "result_measure_value": "7", "retrieved_at": t0},
         {"activity_identifier": "B", "result_measure_value": None, "retrieved_at": t0}],
        # a late row: an old sample exported much later
        [{"activity_identifier": "C", "activity_start_date": dt.date(1980, 5, 1), "result_measure_value": "3",
          "retrieved_at": t0 + dt.timedelta(days=3000)},
         {"activity_identifier": "D", "result_sample_fraction_text": None, "result_measure_value": "4",
          "retrieved_at": t0}],
        [{"activity_identifier": "D", "result_sample_fraction_text": None, "result_measure_value": "6",
          "retrieved_at": t0 + dt.timedelta(days=1)}],
    ]
    for i, rows in enumerate(batches):
        B.wqp(spark, *rows).coalesce(1).write.parquet(f"{folder}/export={i:03d}")
    return B.wqp(spark, {}).schema.add("export", "integer")


def test_upsert_survives_a_restart(spark):
    base = tempfile.mkdtemp(prefix="wqflow-upsert-")
    schema = _exports(spark, f"{base}/exports")
    run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema, most=1)
    run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema)
    run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema)
    got = {(r["activity_identifier"], r["result_sample_fraction_text"]): r["result_measure_value"]
           for r in read_current(spark, f"{base}/store").collect()}
    assert got == {("A", "Total"): "2", ("B", "Total"): "7", ("C", "Total"): "3", ("D", None): "6"}
    assert read_current(spark, f"{base}/store").count() == 4


def test_an_export_rewrites_only_the_parts_of_its_stations(spark):
    base, t0 = tempfile.mkdtemp(prefix="wqflow-parts-"), dt.datetime(2001, 1, 1)
    stations = [f"ST_WQX-{i:02d}" for i in range(40)]
    for export, changed in (1, stations), (2, stations[:1]):
        rows = [{"monitoring_location_identifier": s, "result_measure_value": str(export),
                 "retrieved_at": t0 + dt.timedelta(days=export)} for s in changed]
        B.wqp(spark, *rows).write.parquet(f"{base}/exports/export={export:03d}")
    run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", B.wqp(spark, {}).schema.add("export", "integer"))
    stored = read_current(spark, f"{base}/store")
    assert stored.count() == 40
    assert [r["monitoring_location_identifier"] for r in stored.where("result_measure_value = '2'").collect()] == stations[:1]
    stored_rows = stored.groupBy(F.pmod(F.hash("monitoring_location_identifier"), F.lit(PARTS)).alias("part")).count()
    noted = spark.read.schema(PROGRESS).parquet(f"{base}/store/progress").where("export = 1").select(
        F.explode(F.map_from_arrays("parts", "part_rows")).alias("part", "count"))
    assert sorted(noted.collect()) == sorted(stored_rows.collect())
    replaced = [r["path"] for r in replaced_parts(spark, f"{base}/store").collect()]
    assert len(replaced) == 1 and spark.read.parquet(*replaced).where(f"monitoring_location_identifier = '{stations[0]}'").count() == 1


def test_progress_records_the_last_applied_export(spark):
    from wqflow.streaming.upsert import applied_through

    base = tempfile.mkdtemp(prefix="wqflow-progress-")
    schema = _exports(spark, f"{base}/exports")
    run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema)
    assert applied_through(spark, f"{base}/store") == dt.datetime(2001, 1, 1) + dt.timedelta(days=3000)


def test_exports_of_many_files_are_applied_in_order(spark):
    from wqflow.streaming.upsert import applied_through

    base, t0 = tempfile.mkdtemp(prefix="wqflow-order-"), dt.datetime(2001, 1, 1)
    for export in (3, 1, 2):  # written out of order, so that the files' own times mislead
        rows = [{"activity_identifier": str(i), "result_measure_value": str(export),
                 "retrieved_at": t0 + dt.timedelta(days=export)} for i in range(6)]
        B.wqp(spark, *rows).repartition(4).write.parquet(f"{base}/exports/export={export:03d}")
    schema = B.wqp(spark, {}).schema.add("export", "integer")
    for export in (1, 2, 3):
        assert run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema, most=1) == 1
        assert applied_through(spark, f"{base}/store") == t0 + dt.timedelta(days=export)
        assert {r["result_measure_value"] for r in read_current(spark, f"{base}/store").collect()} == {str(export)}
    assert run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema) == 0


def test_an_export_cut_off_before_its_entry_is_applied_again(spark, monkeypatch):
    from wqflow.streaming import upsert

    base = tempfile.mkdtemp(prefix="wqflow-cut-")
    schema = _exports(spark, f"{base}/exports")

    def cut_off(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "record_progress", cut_off)
        with pytest.raises(Exception):
            run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema)
    assert run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema) == 4
    assert read_current(spark, f"{base}/store").count() == 4


def test_merged_rows_move_once_and_busy_parts_can_be_sliced(spark, monkeypatch):
    from wqflow.streaming import upsert

    base, plans, kind = tempfile.mkdtemp(prefix="wqflow-moved-"), [], type(spark.range(1))
    write = kind.write

    def noted(df):
        if {"part", "activity_identifier"} <= set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write.fget(df)

    t0 = dt.datetime(2001, 1, 1)
    for export in (1, 2):
        rows = [{"activity_identifier": str(i), "result_measure_value": str(export), "retrieved_at": t0 + dt.timedelta(days=export)}
                for i in range(100)]
        B.wqp(spark, *rows).write.parquet(f"{base}/exports/export={export:03d}")
    monkeypatch.setattr(upsert, "SLICE_ROWS", 20, raising=False)
    monkeypatch.setattr(kind, "write", property(noted))
    run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", B.wqp(spark, {}).schema.add("export", "integer"))
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]
    assert [r["result_measure_value"] for r in read_current(spark, f"{base}/store").collect()] == ["2"] * 100


def test_rows_are_not_read_again_to_find_exports_or_to_size_slices(spark, monkeypatch):
    from wqflow.streaming import upsert

    base, t0 = tempfile.mkdtemp(prefix="wqflow-read-"), dt.datetime(2001, 1, 1)
    schema = B.wqp(spark, {}).schema.add("export", "integer")
    exports = lambda: list(upsert.pending_exports(spark, f"{base}/exports", f"{base}/store", schema))
    for export, n in (1, 30), (2, 0), (3, 20):  # the second one is a file without rows
        B.wqp(spark, *[{"activity_identifier": str(i), "retrieved_at": t0 + dt.timedelta(days=export)} for i in range(n)] or [{}]).limit(
            n).coalesce(1).write.parquet(f"{base}/exports/export={export:03d}")
    assert exports() == [1, 3]
    assert run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema, most=1) == 1
    assert exports() == [3]

    def counted(*_):
        raise AssertionError("a part with a known number of rows was counted")

    entries = spark.read.schema(upsert.PROGRESS).parquet(f"{base}/store/progress")
    assert [r["part_rows"] for r in entries.collect()] == [[30]]
    with monkeypatch.context() as patch:
        patch.setattr(type(entries), "count", counted)
        assert run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt", schema) == 1
    assert sorted(r["part_rows"][0] for r in spark.read.schema(upsert.PROGRESS).parquet(
        f"{base}/store/progress").collect()) == [30, 30]
    assert read_current(spark, f"{base}/store").where(F.col("retrieved_at") == t0 + dt.timedelta(days=3)).count() == 20


def test_a_table_without_counts_of_its_parts_is_merged_as_well(spark):
    from wqflow.streaming import upsert

    base = tempfile.mkdtemp(prefix="wqflow-older-")
    schema = _exports(spark, f"{base}/exports")
    run_upsert(spark, f"{base}/exports", f"{base}/new", f"{base}/ckpt", schema, most=2)
    entries = spark.read.schema(upsert.PROGRESS).parquet(f"{base}/new/progress")
    entries.drop("part_rows").write.parquet(f"{base}/store/progress")
    for entry in entries.collect():
        spark.read.parquet(f"{base}/new/table/{entry['folder']}").write.partitionBy("part").parquet(f"{base}/store/table/{entry['folder']}")
    assert run_upsert(spark, f"{base}/exports", f"{base}/store", f"{base}/ckpt2", schema) == 2
    assert read_current(spark, f"{base}/store").count() == 4


def test_no_exports_yet_gives_an_empty_table(spark):
    base = tempfile.mkdtemp(prefix="wqflow-none-")
    assert run_upsert(spark, base, f"{base}/_store", f"{base}/_ckpt", B.wqp(spark, {}).schema.add("export", "integer")) == 0
    assert read_current(spark, f"{base}/_store").count() == 0
