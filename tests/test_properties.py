"""Properties: brute-force statistics, order and partition independence, idempotence, totals."""

import datetime as dt
import itertools
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from wqflow.operators import clean as cl
from wqflow.operators import loads as ld
from wqflow.operators import observations as ob
from wqflow.operators import trends as tr
from wqflow.sources import tables as T


def brute_force(series):
    """Seasonal Sen slope and Kendall test in plain Python: series maps (year, month) -> value."""
    slopes, s, var = [], 0, 0.0
    for month in range(1, 13):
        pts = sorted((y, v) for (y, m), v in series.items() if m == month)
        for (y1, x1), (y2, x2) in itertools.combinations(pts, 2):
            slopes.append((x2 - x1) / (y2 - y1))
            s += (x2 > x1) - (x2 < x1)
        n = len(pts)
        ties = [len(list(g)) for _, g in itertools.groupby(sorted(v for _, v in pts))]
        var += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18.0
    sen = statistics.median(slopes) if slopes else None
    if var <= 0:
        return sen, s, None, None
    z = (s - (s > 0) + (s < 0)) / math.sqrt(var)
    return sen, s, z, math.erfc(abs(z) / math.sqrt(2))


def _series_frame(spark, series_list):
    rows = []
    for i, series in enumerate(series_list):
        for (y, m), v in series.items():
            rows.append((f"S{i}", "X", dt.date(y, m, 10), v))
    return spark.createDataFrame(rows, "site_id string, analysis_name string, sample_date date, value double")


def _random_series(rng):
    series = {}
    for y in range(2001, 2001 + rng.randint(2, 9)):
        for m in rng.sample(range(1, 13), rng.randint(1, 12)):
            series[(y, m)] = float(rng.choice([rng.randint(0, 4), round(rng.uniform(-3, 3), 2)]))
    return series


def test_trend_statistics_match_brute_force(spark):
    rng = random.Random(7)
    series_list = [_random_series(rng) for _ in range(25)]
    got = {r["site"]: r for r in tr.trend_analysis(_series_frame(spark, series_list), ((2000, 2012),)).collect()}
    for i, series in enumerate(series_list):
        sen, s, z, p = brute_force(series)
        r = got[f"S{i}"]
        if all(v == 0 for v in series.values()):
            assert r["sen_slope"] is None
            continue
        assert r["n_months"] == len(series)
        assert (r["sen_slope"] is None and sen is None) or r["sen_slope"] == pytest.approx(sen)
        assert r["mk_s"] == s
        if z is None:
            assert r["mk_z"] is None
        else:
            assert r["mk_z"] == pytest.approx(z) and r["mk_p"] == pytest.approx(p, abs=2e-7)


def test_negating_a_series_negates_slope_and_keeps_p(spark):
    rng = random.Random(3)
    series = _random_series(rng)
    neg = {k: -v for k, v in series.items()}
    a, b = (tr.trend_analysis(_series_frame(spark, [s]), ((2000, 2012),)).collect()[0] for s in (series, neg))
    if a["sen_slope"] is not None:
        assert b["sen_slope"] == pytest.approx(-a["sen_slope"])
    assert b["mk_s"] == -a["mk_s"]
    assert (a["mk_p"] is None and b["mk_p"] is None) or b["mk_p"] == pytest.approx(a["mk_p"])


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_is_idempotent(spark, data_root):
    raw = T.read_table(spark, os.path.join(data_root, "odd"), "wqp_results")
    once = cl.clean_wqp(raw)
    assert _sorted_rows(cl.clean_wqp(once)) == _sorted_rows(once)


def test_dedupe_does_not_depend_on_partitioning(spark, data_root):
    raw = T.read_table(spark, os.path.join(data_root, "odd"), "wqp_results")
    obs = ob.portal_to_observations(cl.clean_wqp(raw))
    a = ob.dedupe_observations(obs.repartition(1))
    b = ob.dedupe_observations(obs.repartition(17, "retrieved_at").sortWithinPartitions(F.rand(5)))
    assert _sorted_rows(a) == _sorted_rows(b)


def test_statewide_total_is_the_sum_of_rivers(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    annual = ld.annual_loads(ld.daily_loads(T.read_daily_series(T.read_table(spark, d, "daily_flow"))))
    rivers = ld.network_loads(annual, T.read_table(spark, d, "gage_network"))
    totals = ld.statewide_totals(rivers)
    state = {(r["water_year"], r["parameter"]): r["value"] for r in totals.filter(F.col("river") == "Statewide").collect()}
    sums = {}
    for r in rivers.collect():
        if r["load_kg"] is not None:
            k = (r["water_year"], r["parameter"])
            sums[k] = sums.get(k, 0.0) + r["load_kg"]
    assert set(sums) <= set(state)
    for k, v in state.items():
        assert (v is None and k not in sums) or v == pytest.approx(sums[k])


def test_release_matches_a_brute_force_cut(spark, data_root):
    from wqflow.plans import release

    d = os.path.join(data_root, "sf0.001")
    got = {(r["site"], r["year"]): r.asDict() for r in release.cut_release(spark, d).collect()}
    table = T.read_table(spark, d, "annual_loads").toPandas()
    expected = 0
    for _, row in table.iterrows():
        if row["year"] < 1976:
            continue
        measures = [c for c in table.columns if c.startswith("p") or c == "mean_flow_cms"]
        if all(row[c] is None or (isinstance(row[c], float) and math.isnan(row[c])) for c in measures):
            continue
        expected += 1
        r = got[(row["site_no"], row["year"])]
        iron = row["p01045_kg"]
        if iron is not None and not math.isnan(iron):
            assert r["iron [kg]"] == pytest.approx(iron * 0.001)
        tp = row["p00665_kg"]
        assert (r["total phosphorus [kg]"] is None) == (tp is None or math.isnan(tp))
        assert r["flow [cms]"] == pytest.approx(row["mean_flow_cms"], nan_ok=True) or r["flow [cms]"] is None
    assert len(got) == expected


def test_model_input_and_trends_do_not_depend_on_partitioning(spark, data_root):
    from wqflow.operators import matrices as mx

    d = os.path.join(data_root, "odd")
    raw = T.read_table(spark, d, "wqp_results")
    xw, sites = T.read_table(spark, d, "crosswalk"), T.read_table(spark, d, "sites")
    shuffled = raw.repartition(11, "retrieved_at").sortWithinPartitions(F.rand(3))
    assert _sorted_rows(mx.pivot_model_input(raw.repartition(1), xw, sites)) == \
        _sorted_rows(mx.pivot_model_input(shuffled, xw, sites))
    a = tr.trend_analysis(mx.pivot_values_flags(raw.repartition(1)))
    b = tr.trend_analysis(mx.pivot_values_flags(shuffled))
    assert _sorted_rows(a.drop("sen_slope", "mk_z", "mk_p")) == _sorted_rows(b.drop("sen_slope", "mk_z", "mk_p"))
    for x, y in zip(_sorted_rows(a), _sorted_rows(b)):
        assert x == pytest.approx(y) if None not in x else x == y


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_scan_rekeying_equals_the_union_of_both_routes(spark, data_root, folder):
    from wqflow.functions.values import five_digit_code
    from wqflow.operators import legacy as lg
    from wqflow.operators.clean import recode_column

    d = os.path.join(data_root, folder)
    legacy, sites = T.read_table(spark, d, "legacy_results"), T.read_table(spark, d, "sites")
    aliases = T.read_table(spark, d, "station_aliases")
    cols = ["gage_id", "start_date", "parm_cd", "result"]
    both = (lg.legacy_to_gage(legacy, sites).select(*cols)
            .unionByName(lg.recover_mislabelled_stations(legacy, sites, aliases).select(*cols)))
    expected = both.withColumn("parm_cd", five_digit_code(recode_column("parm_cd", lg.LEGACY_RECODES)))
    assert _sorted_rows(lg.rekeyed_legacy(legacy, sites, aliases).select(*cols)) == _sorted_rows(expected)
