"""Hand-worked cases: small made-up inputs with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import builders as B
from wqflow.functions.values import water_year
from wqflow.operators import censoring as cen
from wqflow.operators import clean as cl
from wqflow.operators import legacy as lg
from wqflow.operators import loads as ld
from wqflow.operators import lookup as lk
from wqflow.operators import matrices as mx
from wqflow.operators import model_output as mo
from wqflow.operators import observations as ob
from wqflow.operators import trends as tr

D = dt.date(2000, 1, 5)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_screen_wqp_keeps_null_and_numbers(spark):
    df = B.wqp(spark, {"result_measure_value": "ND"}, {"result_measure_value": None},
               {"result_measure_value": "1.5"}, {"activity_type_code": "Field Msr/Obs"},
               {"activity_type_code": None}, {"activity_media_name": "Water "}, {"activity_media_name": None})
    kept = rows(cl.screen_wqp(df), "result_measure_value", "activity_type_code")
    assert kept == sorted([(None, "Sample-Routine"), ("1.5", "Sample-Routine"), ("1.0", None)], key=repr)


def test_clean_rules_in_order_and_idempotent(spark):
    df = B.wqp(spark,
               {"characteristic_name": "Inorganic nitrogen (nitrate and nitrite) ***retired***use Nitrate + Nitrite",
                "result_measure_unit_code": "MG/L"},
               {"characteristic_name": "Dissolved oxygen (DO)", "result_sample_fraction_text": None},
               {"characteristic_name": "Ammonia-nitrogen", "result_measure_unit_code": None},
               {"characteristic_name": "Turbidity", "result_sample_fraction_text": None},
               {"activity_media_name": "Sediment"})
    once = cl.clean_wqp(df)
    got = rows(once, cl.C, cl.FR, cl.U)
    assert got == sorted([("Inorganic nitrogen (nitrate and nitrite)", "Total", "mg/l as N"),
                          ("Oxygen", "Dissolved", "mg/l"), ("Ammonia and ammonium", "Total", "mg/l as N"),
                          ("Turbidity", "Total", "mg/l")], key=repr)
    assert rows(cl.clean_wqp(once), cl.C, cl.FR, cl.U) == got


def test_split_censored(spark):
    df = B.nwis(spark, {"remark_cd": "<", "result_va": 0.5}, {"remark_cd": "E", "result_va": 0.5},
                {"remark_cd": None, "result_va": 0.5})
    got = rows(cen.split_censored(df), "remark_cd", "result", "detection_limit")
    assert got == sorted([("<", None, 0.5), ("E", 0.5, None), (None, 0.5, None)], key=repr)


def test_encode_censored(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 1.0), (0.5, 1.0), (None, 1.0), (2.0, None)],
                               "result double, detection_limit double")
    got = [tuple(r) for r in cen.encode_censored(df).select("value", "remark").collect()]
    assert got == [(2.0, ""), (1.0, "<"), (1.0, "<"), (1.0, "<"), (2.0, "")]


def test_convert_sample_units(spark):
    units = spark.createDataFrame([(915, 91051, "Calcium", "mg/l", "ug/l", 1000.0)],
                                  "parm_cd_nwis int, parm_cd_storet int, description string, unit_nwis string, "
                                  "unit_storet string, conversion double")
    df = B.nwis(spark, {"parm_cd": 915, "result_va": 2.5}, {"parm_cd": 630, "result_va": 2.5})
    assert rows(lk.convert_sample_units(df, units), "parm_cd", "result_va") == [(630, 2.5), (91051, 2500.0)]


def test_recode_parameters_idempotent(spark):
    df = B.nwis(spark, {"parm_cd": 631}, {"parm_cd": 94}, {"parm_cd": None}, {"parm_cd": 630})
    once = cl.recode_parameters(df, as_text=False)
    assert rows(once, "parm_cd") == sorted([(630,), (630,), (None,)], key=repr)
    assert rows(cl.recode_parameters(once, as_text=False), "parm_cd") == rows(once, "parm_cd")


def test_dedupe_keeps_first_portal_row_and_the_usgs_row(spark):
    portal = ob.portal_to_observations(B.wqp(
        spark, {"activity_identifier": "B", "result_measure_value": "2"},
        {"activity_identifier": "A", "result_measure_value": "3"}))
    xw = B.crosswalk(spark, (665, "Phosphorus", "Total", "mg/l"))
    usgs = ob.nwis_to_observations(B.nwis(spark, {"result_va": 4.0}), xw, B.sites(spark))
    site = "ST_WQX-AA-01"
    portal = portal.withColumn("site_id", F.lit(site))
    got = rows(ob.dedupe_observations(ob.union_sources(portal, usgs)), "source_rank", "result")
    assert got == [(0, 3.0), (1, 4.0)]


def _obs(spark, rows_):
    return spark.createDataFrame(
        [("S", D, "Water", "10:00", c, f, "mg/l as P", r, None) for c, f, r in rows_],
        "site_id string, sample_date date, media string, sample_time string, characteristic string, "
        "fraction string, unit string, result double, detection_limit double")


def test_derive_particulate_p(spark):
    for tp, dp, expected in ((0.5, 0.125, (0.375, None)), (0.125, 0.5, (None, 0.01)), (0.5, None, (None, 0.01))):
        obs = _obs(spark, [("Phosphorus", "Total", tp), ("Phosphorus", "Dissolved", dp)])
        assert rows(ob.derive_particulate_p(obs), "result", "detection_limit") == [expected]
    assert ob.derive_particulate_p(_obs(spark, [("Phosphorus", "Total", 0.5)])).count() == 0


def test_derive_total_n(spark):
    for no23, tkn, expected in ((2.0, 0.5, 2.5), (2.0, None, None)):
        obs = _obs(spark, [(ob.NO23_NAME, "Total", no23), (ob.TKN_NAME, "Total", tkn)])
        assert rows(ob.derive_total_n(obs), "result", "detection_limit") == [(expected, None)]


def test_fill_legacy_particulate_p(spark):
    p = spark.createDataFrame([("G", D, "00665", 0.125), ("G", D, "00666", 0.5), ("G", D, "00667", 9.0),
                               ("H", D, "00665", 0.5), ("H", D, "00667", 9.0)],
                              "gage_id string, start_date date, parm_cd string, value double")
    got = rows(lg.fill_legacy_nutrients(p).filter(F.col("parm_cd") == "00667"), "gage_id", "value")
    assert got == [("G", 0.0)]


def test_fill_legacy_total_n_whole_output(spark):
    d2 = dt.date(2000, 1, 6)
    p = spark.createDataFrame([("G", D, "00625", 1.0), ("G", D, "00630", 0.5),
                               ("G", d2, "00600", 4.0), ("G", d2, "00625", 1.0), ("G", d2, "00630", 0.5),
                               ("H", D, "00625", 2.0), ("H", D, "00665", 0.25), ("H", D, "00667", 7.0)],
                              "gage_id string, start_date date, parm_cd string, value double")
    got = rows(lg.fill_legacy_nutrients(p), "gage_id", "start_date", "parm_cd", "value")
    expected = [("G", D, "00600", 1.5), ("G", D, "00625", 1.0), ("G", D, "00630", 0.5),
                ("G", d2, "00600", 4.0), ("G", d2, "00625", 1.0), ("G", d2, "00630", 0.5),
                ("H", D, "00625", 2.0), ("H", D, "00665", 0.25)]
    assert got == sorted(expected, key=repr)


def _limits(spark, limits):
    return spark.createDataFrame([("S", "C", "", "mg/l", D, 1.0, x) for x in limits],
                                 "site_id string, characteristic string, fraction string, unit string, "
                                 "sample_date date, result double, detection_limit double")


def test_censor_limits_max_and_lower_quantile(spark):
    obs = _limits(spark, [1.0, 2.0, 3.0, 4.0, 5.0, None])
    assert rows(cen.censor_limits(obs), "common_limit", "n_limits") == [(5.0, 5)]
    assert rows(cen.censor_limits(obs, 0.7), "common_limit", "n_limits") == [(3.0, 5)]


def test_censor_limits_quantile_with_repeated_limits(spark):
    limits = [0.5] * 7 + [1.0] * 2 + [2.0]
    obs = _limits(spark, limits)
    expected = sorted(limits)[math.floor(0.7 * (len(limits) - 1))]
    assert rows(cen.censor_limits(obs, 0.7), "common_limit") == [(expected,)]


def test_cull_high_limits(spark):
    obs = _limits(spark, [3.0, 4.0, None])
    common = spark.createDataFrame([("S", "C", "", "mg/l", 3.0, 1)], "site_id string, characteristic string, "
                                   "fraction string, unit string, common_limit double, n_limits long")
    assert rows(cen.cull_high_limits(obs, common), "detection_limit") == sorted([(3.0,), (None,)], key=repr)


def test_recensor(spark):
    df = spark.createDataFrame([(2.0, 3.0), (3.0, 3.0), (4.0, 3.0), (None, 3.0)], "result double, common_limit double")
    got = [tuple(r) for r in cen.recensor(df).select("value", "flag").collect()]
    assert got == [(3.0, True), (3.0, True), (4.0, False), (None, False)]
    filled = [tuple(r) for r in cen.recensor(df, fill_nondetects=True).select("value", "flag").collect()]
    assert filled[-1] == (3.0, True)


def test_pivot_model_input_remark_of_chosen_row(spark):
    xw = B.crosswalk(spark, (665, "Phosphorus", "Total", "mg/l as P"))
    res = B.wqp(spark, {"result_measure_value": "2", "retrieved_at": dt.datetime(2000, 2, 1)},
                {"result_measure_value": None, "detection_limit_value": 1.0, "retrieved_at": dt.datetime(2000, 3, 1)})
    assert rows(mx.pivot_model_input(res, xw, B.sites(spark)), "value", "remark") == [(2.0, "")]
    assert rows(mx.pivot_model_input(res, xw, B.sites(spark), remarks="concat"), "value", "remark") == [(2.0, "<")]


def test_drop_sparse_analytes_strict_bounds(spark):
    data = [("A", 0)] * 50 + [("B", 0)] * 51 + [("C", 0)] * 26 + [("C", 1)] * 26
    df = spark.createDataFrame([(s, "X", "", 1.0, "<" if c else "") for s, c in data],
                               "site_id string, characteristic string, fraction string, value double, remark string")
    assert rows(cen.drop_sparse_analytes(df), "site_id") == [("B",)]


def test_merge_legacy_modern_row_and_cell(spark):
    legacy = spark.createDataFrame([("G", D, "00665", 0.3)], "gage_id string, start_date date, parm_cd string, value double")
    modern = spark.createDataFrame([("G", D, "00630", 2.0, "")],
                                   "gage string, sample_date date, parm_cd string, value double, remark string")
    assert rows(lg.merge_legacy_modern(legacy, modern), "parm_cd") == [("00665",)]
    assert rows(lg.merge_legacy_modern(legacy, modern, "cell"), "parm_cd") == [("00630",), ("00665",)]


def test_water_year(spark):
    df = spark.createDataFrame([(dt.date(2020, 9, 30),), (dt.date(2020, 10, 1),)], "d date")
    assert [r[0] for r in df.select(water_year("d")).collect()] == [2020, 2021]


def test_daily_loads(spark):
    s = spark.createDataFrame([("G", D, 100.0, 2.0, None)],
                              "site_no string, obs_date date, q double, no3_mg_per_l double, total_p_mg_per_l double")
    got = dict(rows(ld.daily_loads(s), "parameter", "load_kg"))
    assert got["no3"] == pytest.approx(489.314304)
    assert got["total_p"] is None


def test_network_loads(spark):
    annual = spark.createDataFrame([("G1", 2000, "tp", 100.0), ("G2", 2000, "tp", 40.0), ("G3", 2000, "tp", 10.0)],
                                   "site_no string, water_year int, parameter string, load_kg double")
    net = B.network(spark, ("G1", "R1", "at a", 0.5, "G2", None), ("G3", "R3", "at c", 1.0, "G9", None))
    got = dict(rows(ld.network_loads(annual, net), "gage_id", "load_kg"))
    assert got == {"G1": 30.0, "G3": None}
    assert dict(rows(ld.network_loads(annual, net, nested=False), "gage_id", "load_kg")) == {"G1": 50.0, "G3": 10.0}


def test_period_mean_se_counts_missing_years(spark):
    panel = spark.createDataFrame([("R", y, "tp", v) for y, v in ((1980, 2.0), (1981, 4.0), (1982, 6.0), (1983, None))],
                                  "river string, water_year int, parameter string, load_kg double")
    r = ld.period_mean_se(panel).collect()[0]
    assert (r["mean"], round(r["se"], 6), r["n_years"]) == (4.0, 0.816497, 4)


def test_change_by_basin(spark):
    panel = spark.createDataFrame([("R", y, "tp", v) for y, v in ((1980, 2.0), (1981, 4.0), (2017, 7.0), (2018, 11.0))],
                                  "river string, water_year int, parameter string, value double")
    r = ld.change_by_basin(panel, baseline=(1980, 1981), study=(2017, 2018)).collect()[0]
    assert (r["change"], round(r["se"], 6)) == (6.0, 1.581139)


def test_trending_parameters_need_not_share_a_site(spark):
    t = spark.createDataFrame([("A", "P", 60, 0.5), ("B", "P", 10, 0.01), ("C", "Q", 60, 0.5)],
                              "site string, parameter string, n_months long, mk_p double")
    assert rows(tr.trending_parameters(t), "parameter") == [("P",)]


def test_classify_nhst_trends_boundaries(spark):
    est = spark.createDataFrame([("S", "P", 1978, 2017, -1.0, p) for p in (0.05, 0.1, 0.3)],
                                "site_no string, parameter_cd string, yr_start int, yr_end int, estf double, pvalf double")
    got = [tuple(r) for r in mo.classify_nhst_trends(est).select("tier", "direction").collect()]
    assert got == [(1, -1), (0, 0), (2, -1)]


def test_trend_analysis_worked_example(spark):
    vals = [("S", "X", dt.date(y, m, 15), v) for m, vs in ((1, (1.0, 2.0, 3.0)), (2, (2.0, 4.0, 6.0)))
            for y, v in zip((2001, 2002, 2003), vs)]
    df = spark.createDataFrame(vals, "site_id string, analysis_name string, sample_date date, value double")
    monthly = tr.period_monthly(df, ((2000, 2004),))
    keys = ["site_id", "analysis_name", "start_yr", "end_yr"]
    mk = tr.seasonal_mann_kendall(monthly, keys).collect()[0]
    r = tr.trend_analysis(df, ((2000, 2004),)).collect()[0]
    assert r["sen_slope"] == 1.5 and r["mk_s"] == 6 and r["n_months"] == 6
    assert round(mk["mk_var"], 6) == 7.333333
    assert round(r["mk_z"], 6) == 1.846372
    assert round(r["mk_p"], 6) == 0.064838


def test_all_zero_series_keeps_count_without_statistics(spark):
    df = spark.createDataFrame([("S", "X", dt.date(y, 1, 15), 0.0) for y in (2001, 2002, 2003)],
                               "site_id string, analysis_name string, sample_date date, value double")
    r = tr.trend_analysis(df, ((2000, 2004),)).collect()[0]
    assert r["n_months"] == 3 and r["sen_slope"] is None and r["mk_p"] is None


def test_percentiles_interpolate_linearly(spark):
    comp = spark.createDataFrame([("G", "00665", 1978, 2017, i, float(i), 0.0, 0.0, 0.0, 0.0, 0.0) for i in range(1, 5)]
                                 + [("G", "00665", 1978, 2017, 0, 99.0, 0.0, 0.0, 0.0, 0.0, 0.0)], B.COMPONENT_SCHEMA)
    r = mo.bootstrap_intervals(comp).filter(F.col("component") == "WT").collect()[0]
    assert (r["p05"], r["p50"], r["n"]) == (pytest.approx(1.15), 2.5, 4)


def test_sequence_within_a_hot_key(spark):
    data = [("hot", i % 97, i) for i in range(3000)] + [("cold", i, i) for i in range(5)]
    df = spark.createDataFrame(data, "k string, a int, b int").repartition(13)
    got = ob.sequence_within(df, "k", ["a", "b"], partitions=11)
    expected = {}
    for k, a, b in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        expected[(k, a, b)] = len([1 for key in expected if key[0] == k]) + 1
    assert {(r["k"], r["a"], r["b"]): r["seq"] for r in got.collect()} == expected


LAYOUT2 = ("station_code string, monitoring_program string, fraction string, analyte string, reporting_limit double, "
           "censored_result double, result_value double, startdate date, starttime string, units string, "
           "medium string, remark string")


def test_legacy_layout_two_mappings(spark):
    # Made-up rows in the alternate legacy layout.
    df = spark.createDataFrame([("AA-01", "P", "Total", "Phosphorus", 0.05, 0.05, None, D, "09:00:00", "mg/l as P",
                                 "Water", "<"),
                                ("AA-01", "P", None, "Unknown", None, 2.0, 2.0, D, "00:05:00", "mg/l", None, None)],
                               LAYOUT2)
    xw = B.crosswalk(spark, (665, "Phosphorus", "Total", "mg/l as P"))
    got = rows(ob.legacy2_to_legacy(df, xw), "parm_cd", "start_time", "result", "remark")
    assert got == sorted([(665, "900", 0.05, "<"), (None, "05", 2.0, None)], key=repr)
    obs = rows(ob.legacy2_to_observations(df), "site_id", "characteristic", "result", "detection_limit", "media")
    assert obs == sorted([("AA-01", "Phosphorus", None, 0.05, "Water"), ("AA-01", "Unknown", 2.0, None, None)], key=repr)


def test_complete_years_any_and_all(spark):
    panel = spark.createDataFrame([("R1", 2000, "tp", 1.0), ("R2", 2000, "tp", 2.0), ("R1", 2001, "tp", None),
                                   ("R2", 2001, "tp", 3.0), ("R1", 2002, "tp", None), ("R2", 2002, "tp", None)],
                                  "river string, water_year int, parameter string, load_kg double")
    assert {r[0] for r in ld.complete_years(panel).select("water_year").collect()} == {2000}
    assert {r[0] for r in ld.complete_years(panel, "all").select("water_year").collect()} == {2000, 2001}


def test_percent_above_baseline_window_keeps_null_keys_unmatched(spark):
    loads = spark.createDataFrame(
        [("R", 1980, "no3", 2.0), ("R", 1981, "no3", 4.0), ("R", 2017, "no3", 6.0), ("R", 2017, "total_p", 1.0),
         (None, 1980, "no3", 2.0), (None, 2017, "no3", 3.0)],
        "river string, water_year int, parameter string, load_kg double")
    got = rows(ld.percent_above_baseline(loads, baseline=(1980, 1996)), "river", "water_year", "parameter", "pct")
    expected = [("R", 1980, "no3", -100.0 / 3), ("R", 1981, "no3", 100.0 / 3), ("R", 2017, "no3", 100.0),
                ("R", 2017, "total_p", None), (None, 1980, "no3", None), (None, 2017, "no3", None)]
    assert len(got) == len(expected)
    for g, e in zip(got, sorted(expected, key=repr)):
        assert g[:3] == e[:3] and (g[3] == e[3] if e[3] is None else math.isclose(g[3], e[3]))


def test_statewide_yield_counts_the_area_of_rivers_without_loads(spark):
    loads = spark.createDataFrame([("A", 2000, "no3", 10.0)], "river string, water_year int, parameter string, load_kg double")
    areas = spark.createDataFrame([("A", 2.0), ("B", 3.0)], "river string, area_acres double")
    got = rows(ld.statewide_totals(loads, areas, "yield"), "river", "value")
    assert got == [("A", 5.0), ("Statewide", 2.0)]


def test_site_info_keeps_stations_without_results(spark):
    from wqflow.operators.lookup import attach_site_info

    sites = spark.createDataFrame([("AA-01", 1.0, 2.0, "h", "s", "l"), ("AA-02", 3.0, 4.0, "h", "s", "l")],
                                  "station_code string, lat_dd double, long_dd double, huc8 string, stream_name string, location string")
    results = spark.createDataFrame([("ST_WQX-AA-01", "x"), ("ST_WQX-AA-01", "x"), ("other", "y"), (None, "z")],
                                    "monitoring_location_identifier string, value string")
    got = rows(attach_site_info(results, sites), "station_code", "value", "lat_dd")
    assert got == [("AA-01", "x", 1.0), ("AA-01", "x", 1.0), ("AA-02", None, 3.0)]


def test_numbering_keeps_rows_without_a_key(spark):
    df = spark.createDataFrame([("A", 1), (None, 2), (None, 1)], "site string, day int")
    assert sorted(rows(ob.sequence_within(df, "site", ["day"], "n"), "site", "day", "n"), key=repr) == sorted(
        [("A", 1, 1), (None, 1, 1), (None, 2, 2)], key=repr)


def test_labels_of_names_that_differ_in_case():
    from wqflow.operators.matrices import distinct_labels

    assert distinct_labels(["Iron", "iron", "IRON"]) == {"Iron": "Iron", "iron": "iron (2)", "IRON": "IRON (3)"}


def test_overlapping_periods_each_count_their_years(spark):
    panel = spark.createDataFrame([("A", y, "TP", float(y)) for y in range(2000, 2006)],
                                  "river string, water_year int, parameter string, load_kg double")
    got = {r.period: r for r in ld.period_mean_se(panel, {"baseline": (2000, 2005), "study": (2003, 2005)}).collect()}
    assert (got["baseline"].mean, got["baseline"].n_years) == (2002.5, 6)
    assert (got["study"].mean, got["study"].n_years) == (2004.0, 3)
    change = ld.change_by_basin(panel, (2000, 2005), (2003, 2005), value="load_kg").first()
    assert change.change == 1.5
    percent = ld.period_percent_change(panel, (2000, 2005), (2003, 2005)).first()
    assert percent.pct == pytest.approx(1.5 / 2002.5 * 100)


ESTIMATES = ("site_no string, parameter_cd string, yr_start int, yr_end int, estc double, likecup double, likecdown double")
TRENDS = ("site string, parameter string, start_yr int, end_yr int, sen_slope double, mk_p double, n_months long")


def test_compare_methods_links_station_and_gage(spark):
    trends = spark.createDataFrame([
        ("ST_WQX-AA-01", "Total Phosphorus", 1978, 2017, 0.5, 0.01, 60), ("ST_WQX-AA-01", "Total Phosphorus", 2008, 2017, 0.5, 0.2, 60),
        ("ST_WQX-BB-02", "Total Phosphorus", 1978, 2017, -0.5, 0.15, 60), ("ST_WQX-BB-02", "Total Phosphorus", 2008, 2017, -0.5, 0.01, 50),
        ("ST_WQX-CC-03", "Total Phosphorus", 1978, 2017, 0.5, 0.01, 60), ("ST_WQX-AA-01", "Lead", 1978, 2017, 0.5, 0.01, 60)], TRENDS)
    estimates = spark.createDataFrame([
        ("03000000", "00665", 1978, 2017, 1.0, 0.9, 0.1), ("03000000", "00665", 2008, 2017, 1.0, 0.2, 0.86),
        ("03000001", "00665", 1978, 2017, 1.0, 0.9, None), ("03000001", "00665", 2008, 2017, None, None, None),
        ("03000000", "00666", 1978, 2017, 1.0, 0.9, 0.9)], ESTIMATES)
    sites = B.sites(spark, {}, {"station_code": "BB-02", "usgs_gage": "03000001"}, {"station_code": "CC-03", "usgs_gage": None})
    codes = B.crosswalk(spark, (665, "Phosphorus", "Total", "mg/l"), (665, "Phosphorus", "Total", "ug/l"), (666, "Phosphorus", "Total", "mg/l"))
    got = {(r.site[-2:], r.parameter_cd, r.start_yr): (r.seasonal, r.model, r.verdict)
           for r in tr.compare_methods(trends, estimates, sites, codes).collect()}
    assert got == {("01", "00665", 1978): (1, 1, "agree"), ("01", "00665", 2008): (0, -1, "model only"),
                   ("02", "00665", 1978): (-1, 1, "oppose"), ("02", "00665", 2008): (0, 0, "none"),
                   ("01", "00666", 1978): (1, 0, "seasonal only")}


def test_joint_scale_divides_by_the_largest_significant_change(spark):
    trends = spark.createDataFrame([("s1", "Total Phosphorus", 1978, 2017, 0.1, 0.01, 60), ("s2", "Total Phosphorus", 1978, 2017, 0.2, 0.5, 60),
                                    ("s1", "Lead", 1978, 2017, 0.1, 0.01, 60)], TRENDS)
    changes = trends.selectExpr("site", "parameter", "start_yr", "end_yr", "sen_slope * 40 AS change")
    estimates = spark.createDataFrame([("g1", "00665", 1978, 2017, -2.0, 0.1, 0.9), ("g2", "00665", 2008, 2017, 16.0, 0.5, 0.5),
                                       ("g1", "00631", 1978, 2017, 3.0, None, 0.5), ("g2", "00631", 1978, 2017, None, 0.9, None)], ESTIMATES)
    codes = B.crosswalk(spark, (665, "Phosphorus", "Total", "mg/l"))
    got = {(r.source, r.site, r.parameter_cd): (r.change, r.significant, r.scaled) for r in tr.joint_scale(trends, changes, estimates, codes).collect()}
    assert got == {("seasonal", "s1", "00665"): (4.0, True, 1.0), ("seasonal", "s2", "00665"): (8.0, False, 2.0),
                   ("model", "g1", "00665"): (-2.0, True, -0.5), ("model", "g2", "00665"): (16.0, False, 4.0),
                   ("model", "g1", "00631"): (3.0, False, 0.0), ("model", "g2", "00631"): (None, True, None)}


def test_conform_columns_keeps_every_row(spark):
    wide = spark.createDataFrame([("g", 1.5, 2), ("h", None, 3)], "gage string, p00665 double, p09999 int")
    got = mx.conform_columns(wide, [("gage", "string"), ("p00600", "double"), ("p00665", "double"), ("r00665", "string")])
    assert got.dtypes == [("gage", "string"), ("p00600", "double"), ("p00665", "double"), ("r00665", "string")]
    assert sorted(map(tuple, got.collect())) == [("g", None, 1.5, None), ("h", None, None, None)]
