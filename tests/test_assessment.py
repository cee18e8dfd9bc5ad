"""Hand-worked cases for running means, flow duration, gap filling, series assessment and source agreement."""

import datetime as dt
import os
import statistics

import pytest

from wqflow.operators import agreement, flow, loads
from wqflow.plans import report

DAY = dt.date(2001, 6, 1)
SERIES = "site_no string, obs_date date, q double, no3_mg_per_l double, total_p_mg_per_l double"


def day(n):
    return DAY + dt.timedelta(n)


def test_running_mean_counts_calendar_years(spark):
    rows = [("r", 1980, "no3", 2.0), ("r", 1981, "no3", 4.0), ("r", 1983, "no3", 6.0), ("r", 1986, "no3", None),
            ("r", 1999, "no3", None)]
    got = {r.water_year: r for r in loads.running_mean_loads(
        spark.createDataFrame(rows, "river string, water_year int, parameter string, value double")).collect()}
    assert (got[1983].running_mean, got[1983].n_values, got[1983].baseline_mean, got[1983].pct) == (4, 3, 4, 0)
    assert (got[1986].running_mean, got[1986].n_values) == (6, 1)
    assert (got[1999].running_mean, got[1999].n_values, got[1999].pct) == (None, 0, None)


def test_flow_duration_zones(spark):
    rows = [("g", day(i), float(i), 1.0 if i > 1 else None, None) for i in range(1, 11)] + [("g", day(20), None, 1.0, 1.0)]
    got = {(r.parameter, r.zone): r for r in flow.load_duration(spark.createDataFrame(rows, SERIES)).collect()}
    ranges = {"high": (10, 10), "moist": (7, 9), "mid": (5, 6), "dry": (2, 4), "low": (1, 1)}
    assert {z: (r.min_flow, r.max_flow) for (p, z), r in got.items() if p == "no3"} == ranges
    assert got["no3", "high"].load_share == pytest.approx(100 * 10 / 54)
    assert (got["no3", "low"].n_days, got["no3", "low"].n_loads, got["no3", "low"].load_kg) == (1, 0, None)
    assert got["total_p", "high"].load_share is None


def test_gaps_of_up_to_a_month_are_filled(spark):
    rows = [("g", day(0), 10.0, None, 1.0), ("g", day(3), 40.0, 5.0, None), ("g", day(34), 71.0, 5.0, 1.0),
            ("g", day(66), 1.0, 5.0, 1.0), (None, day(1), 1.0, 1.0, 1.0), ("g", None, 1.0, 1.0, 1.0)]
    series = spark.createDataFrame(rows, SERIES)
    got = {r.obs_date: r for r in flow.gap_values(series, ["q", "no3_mg_per_l", "total_p_mg_per_l"]).collect()}
    assert set(got) == {day(i) for i in range(1, 34) if i != 3}
    assert (got[day(1)].filled_q, got[day(2)].filled_q, got[day(4)].filled_q) == (20, 30, 41)
    assert got[day(1)].filled_no3_mg_per_l is None and got[day(4)].filled_no3_mg_per_l == 5
    assert all(r.filled_total_p_mg_per_l is None for r in got.values())
    annual = {(r.site_no, r.water_year, r.parameter): r for r in flow.gap_filled_annual_loads(series).collect()}
    no3 = annual["g", 2001, "no3"]
    assert no3.unfilled_kg == pytest.approx(5 * (40 + 71 + 1) * 2.44657152)
    assert no3.load_kg == pytest.approx(5 * (sum(range(40, 72)) + 1) * 2.44657152)


def test_unfilled_loads_are_the_network_loads(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        value = lambda x: None if x is None else round(x, 3)
        both = [sorted(((r.river, r.water_year or 0, r.parameter, value(r[column])) for r in df.collect()), key=repr)
                for df, column in ((report.network_loads(spark, tables), "load_kg"),
                                   (report.gap_filled_river_loads(spark, tables), "unfilled_kg"))]
        assert both[0] == both[1] and both[0]


def test_series_assessment(spark):
    samples = [("g", day(i), "00665", 1.0, "<" if i < 20 else "") for i in range(0, 120, 2)]
    samples += [("g", day(5), "00630", 1.0, ""), ("h", day(0), "00630", 1.0, "<"), ("h", day(9), "00630", 1.0, "")]
    series = [("g", day(i), None if i == 8 else 1.0, None, None) for i in range(-5, 200) if i not in (3, 4, 5)]
    got = {(r.gage, r.parm_cd): tuple(r)[2:] for r in agreement.assess_series(
        spark.createDataFrame(samples, "gage string, sample_date date, parm_cd string, value double, remark string"),
        spark.createDataFrame(series + series[:9], SERIES)).collect()}
    assert got["g", "00665"] == (60, 10, 58, day(0), day(118), 2, 4, True)
    assert got["g", "00630"] == (1, 0, 0, day(5), day(5), None, 1, False)
    assert got["h", "00630"] == (2, 1, 0, day(0), day(9), 9, 10, False)


def test_source_agreement(spark):
    row = lambda rank, n, result, site="s": (rank, site, day(n), "Phosphorus", "Total", None, result)
    rows = [row(0, 0, 3.0), row(0, 0, 3.0), row(0, 0, 5.0), row(1, 0, 4.0), row(0, 1, 1.0), row(1, 1, 3.0),
            row(0, 2, -1.0), row(1, 2, 1.0), row(0, 3, 2.0), row(1, 3, 6.0), row(2, 3, 6.0), row(1, 4, None), row(0, 4, 1.0),
            row(0, 5, 9.0, "other"), row(1, 5, 1.0)]
    got = {(r.source_a, r.source_b): (r.n_pairs, r.mean_difference, r.median_rpd) for r in agreement.source_differences(
        spark.createDataFrame(rows, "source_rank int, site_id string, sample_date date, characteristic string, "
                                    "fraction string, unit string, result double")).collect()}
    assert got == {("portal", "usgs"): (4, -2, 100), ("portal", "archive"): (1, -4, 100), ("usgs", "archive"): (1, 0, 0)}


def test_exact_median(spark):
    groups = {"a": [1.0], "b": [1.0, 2.0], "c": [5.0, 1.0, 1.0, 1.0], "d": [3.0, 9.0, 4.0, 4.0, 8.0], "e": [1.0, 1.0, 2.0, 2.0]}
    df = spark.createDataFrame([(k, x) for k, values in groups.items() for x in [*values, None]], "k string, x double")
    assert {r.k: r.median_x for r in agreement.exact_median(df, ["k"], "x").collect()} == {
        k: statistics.median(v) for k, v in groups.items()}
