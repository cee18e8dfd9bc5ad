"""Hand-worked cases for the load model's input and check, the registry's effect on the archive, and stored results."""

import datetime as dt
import os

import pytest

import builders as B
from wqflow.operators import load_model, registry
from wqflow.operators.release import correct_annual_loads, correct_load_columns
from wqflow.plans import ingest
from wqflow.sources.sinks import read_published
from wqflow.sources.tables import read_annual_loads, read_table

DAY = dt.date(2001, 6, 1)
FLOW = "site_no string, obs_date date, q double"


def day(n):
    return DAY + dt.timedelta(n)


def test_a_plain_estimate_stands_beside_the_models_load(spark):
    series = [("g", day(i), q) for i, q in enumerate([10.0, 20.0, 30.0, None])]
    samples = [("g", day(1), "00665", 2.0), ("g", day(1), "01045", 2.0), ("g", day(3), "00665", 9.0), ("g", day(0), "00600", 1.0)]
    loads = [("g", 2001, "00665", "kg", 146.7942912), ("g", 2001, "01045", "kg", 0.0), ("g", 2001, "00600", "kg", None)]
    got = {r.parameter_cd: r for r in load_model.check_loads(
        spark.createDataFrame(samples, "gage string, sample_date date, parm_cd string, value double"),
        load_model.flow_days(spark.createDataFrame(series, FLOW)),
        spark.createDataFrame(loads, "site_no string, year int, parameter_cd string, measure string, value double")).collect()}
    assert set(got) == {"00665", "01045"}
    assert (got["00665"].n_samples, got["00665"].flow_days) == (1, 3)
    assert got["00665"].estimate_kg == pytest.approx(293.5885824) and got["00665"].ratio == pytest.approx(2)
    assert got["01045"].estimate_kg == pytest.approx(0.2935885824) and got["01045"].ratio is None


def test_the_best_source_wins_a_days_sample(spark):
    schema = ("site_id string, sample_date date, sample_time string, characteristic string, fraction string, unit string, "
              "result double, detection_limit double, source_rank int")
    phosphorus = ("ST_WQX-AA-01", DAY)
    observations = spark.createDataFrame([
        (*phosphorus, "08:00", "Phosphorus", "Total", "mg/l as P", 5.0, None, 1),
        (*phosphorus, None, "Phosphorus", "Total", "mg/l as P", 1.0, None, 0),
        (*phosphorus, "09:00", "Phosphorus", "Total", "mg/l as P", None, 0.1, 0),
        (*phosphorus, "09:00", "pH", None, None, 7.0, None, 2),
        (*phosphorus, "09:00", "Unlisted", None, None, 7.0, None, 0),
        ("ST_WQX-BB-02", DAY, "09:00", "pH", None, None, 7.0, None, 0)], schema)
    sites = B.sites(spark, {}, {}, {"station_code": "BB-02", "usgs_gage": None})
    codes = B.crosswalk(spark, (665, "Phosphorus", "Total", "mg/l as P"), (400, "pH", None, None))
    got = {tuple(r) for r in load_model.gage_samples(observations, codes, sites).collect()}
    assert got == {("03000000", DAY, "00665", 0.1, "<", 0), ("03000000", DAY, "00400", 7.0, "", 2)}


def _archive(spark, *stations):
    return spark.createDataFrame([("21STAMB", s, 665, DAY, None) for s in stations],
                                 "agency string, station string, param int, start_date date, result_value string")


def test_a_new_gage_gains_the_archive_rows_of_its_site(spark):
    old = B.sites(spark, {"usgs_code": "1", "usgs_gage": None}, {"station_code": "BB", "usgs_code": "2", "usgs_gage": "3"},
                  {"station_code": "CC", "usgs_code": "2", "usgs_gage": "3"})
    new = B.sites(spark, {"usgs_code": "1", "usgs_gage": "G"}, {"station_code": "BB", "usgs_code": "2", "usgs_gage": "2"},
                  {"station_code": "DD", "usgs_code": None, "usgs_gage": None})
    archive = _archive(spark, *["1"] * 5, " 2 ", "3", "other")
    got = {tuple(r) for r in registry.archive_impact(archive, old, new).collect()}
    assert got == {("G", 665, 0, 5, 5, 0), ("3", 665, 2, 0, 0, 2), ("2", 665, 0, 1, 1, 0)}
    assert {(r.n_gained, r.n_lost) for r in registry.archive_impact(archive, old, old).collect()} == {(0, 0)}
    changes = {tuple(map(str, r)) for r in registry.registry_changes(old, new).collect()}
    assert changes == {("AA-01", "other gage", "[]", "['G']"), ("BB", "other gage", "['3']", "['2']"),
                       ("CC", "dropped", "['3']", "[]"), ("DD", "added", "[]", "[]")}


def test_columns_are_corrected_as_the_long_loads_are(spark, data_root):
    table = read_table(spark, os.path.join(data_root, "sf0.001"), "annual_loads")
    first = table.where("p00665_kg is not null").orderBy("site_no", "year").first()
    cells = [(first.site_no, first.year, code) for code in ("00665", "01045")]
    wide = read_annual_loads(correct_load_columns(table, cells))
    long = correct_annual_loads(read_annual_loads(table), cells)
    assert wide.exceptAll(long).count() == long.exceptAll(wide).count() == 0
    blank = wide.where(f"site_no = '{first.site_no}' and year = {first.year} and value is null and parameter_cd = '00665'")
    assert {"kg", "gse"} <= {r.measure for r in blank.collect()}


def test_quarantined_results_keep_their_text_and_reason(spark, data_root):
    good = ingest.ingest_wqp_results(spark, os.path.join(data_root, "odd"))
    stored = read_published(spark, "wqp_results")
    bad = stored.where("quarantine_reason is not null")
    assert bad.count() > 0 and bad.where("value_text is null or result is not null").count() == 0
    assert stored.count() == good.count() + bad.count()
