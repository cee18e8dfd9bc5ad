"""Stored tables keep their name over reruns, and intermediate tables go when a job ends."""

import os

import pytest

from wqflow.plans import matrices, preparation, release, storage
from wqflow.session import storage_root
from wqflow.sources.sinks import (drop_intermediates, publish, published_together, read_published, scratch_tables, store,
                                  superseded_versions, without_intermediates)


def _scratch_folders(spark) -> list[str]:
    folder = storage_root(spark).removeprefix("file:") + "/wqflow/scratch"
    return os.listdir(folder) if os.path.isdir(folder) else []


def test_a_rerun_replaces_the_table_also_while_it_is_read(spark):
    first = publish(spark, spark.createDataFrame([(1, "01"), (2, "02")], "`a.b` long, code string"), "replaced", partition_by="code")
    second = publish(spark, first.where("code = '02'"), "replaced", partition_by="code")
    assert [tuple(r) for r in read_published(spark, "replaced").collect()] == [(2, "02")]
    assert first.count() == 2 and second.columns == ["a.b", "code"]


def test_a_failed_write_keeps_the_previous_version(spark):
    publish(spark, spark.range(3), "kept")
    with pytest.raises(Exception):
        publish(spark, spark.range(3).selectExpr("raise_error('made up for the test') AS id"), "kept")
    assert read_published(spark, "kept").count() == 3


def test_scratch_tables_are_removed_also_after_an_error(spark):
    with pytest.raises(ValueError):
        with scratch_tables(spark) as scratch:
            assert scratch(spark.range(5), "numbers").count() == 5
            assert _scratch_folders(spark)
            raise ValueError
    assert not _scratch_folders(spark)


def test_harmonising_twice_leaves_one_current_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = preparation.harmonise_observations(spark, folder).count()
    again = preparation.harmonise_observations(spark, folder)
    assert rows == again.count() == read_published(spark, "observations").count() > 0
    assert not _scratch_folders(spark)


def test_backfill_counts_rows_as_they_are_written(spark, data_root, caplog):
    folder = os.path.join(data_root, "sf0.001")
    caplog.set_level("INFO", "wqflow")
    merged = matrices.backfill_legacy(spark, folder).count()
    gaps = matrices.legacy_gap_rows(spark, folder).count()
    days = matrices.overlapping_site_days(spark, folder).count()
    line = next(r.getMessage() for r in caplog.records if r.getMessage().startswith("backfill_legacy"))
    assert f"gap_rows={gaps}, overlapping_gage_days={days}, merged_rows={merged}" in line


def test_the_release_is_read_back_from_its_csv(spark, data_root):
    out = release.cut_release(spark, os.path.join(data_root, "sf0.001"))
    assert all(path.endswith(".csv") for path in out.inputFiles())
    assert out.schema == read_published(spark, "release_csv").schema and out.count() > 0


def test_rebuilding_twice_leaves_three_tables_and_no_intermediates(spark, data_root):
    folder, root = os.path.join(data_root, "sf0.001"), storage_root(spark).removeprefix("file:") + "/wqflow"
    drop_intermediates()
    first = sorted(map(tuple, storage.rebuild_stored_tables(spark, folder).collect()))
    reader = read_published(spark, "site_values")
    before = {name: os.listdir(f"{root}/{name}") for name in os.listdir(root)}
    assert sorted(map(tuple, storage.rebuild_stored_tables(spark, folder).collect())) == first
    assert [row[0] for row in first] == ["model_input", "observations", "site_values"]
    grown = {name: len(os.listdir(f"{root}/{name}")) - len(before[name]) for name in before}
    assert {name for name, n in grown.items() if n} == {"model_input", "observations", "site_values"} and set(grown.values()) == {0, 1}
    assert reader.count() == first[2][1]
    assert all(os.path.isdir(r.path.removeprefix("file:")) for r in superseded_versions(spark, "site_values").collect())
    assert superseded_versions(spark, "site_values").count() >= 1


def test_tables_published_together_change_all_or_none(spark):
    publish(spark, spark.range(1), "left")
    with pytest.raises(ValueError), published_together(spark):
        unused = publish(spark, spark.range(2), "left")
        path = unused.inputFiles()[0].removeprefix("file:")
        assert unused.count() == 2 and read_published(spark, "left").count() == 1
        raise ValueError
    assert read_published(spark, "left").count() == 1 and not os.path.exists(path)
    with published_together(spark):
        publish(spark, spark.range(3), "left")
        publish(spark, spark.range(4), "right")
    assert (read_published(spark, "left").count(), read_published(spark, "right").count()) == (3, 4)


def test_intermediates_go_when_asked(spark):
    kept = store(spark, spark.range(5), "made-up")
    with without_intermediates():
        gone = store(spark, spark.range(5), "made-up").inputFiles()[0].removeprefix("file:")
    assert kept.count() == 5 and not os.path.exists(gone)
    path = kept.inputFiles()[0].removeprefix("file:")
    drop_intermediates()
    assert not os.path.exists(path)
