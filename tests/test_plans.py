"""Plan checks: jobs stay on native expressions and never plan a cartesian product."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

import builders as B
from jobs import job

JOBS = ["harmonise_frame", "pivot_model_input", "pivot_values_flags", "trend_analysis", "merge_legacy_modern",
        "network_loads", "change_by_basin", "component_totals", "sort_observations", "censor_limits",
        "cull_high_limits", "dedupe_observations", "derive_particulate_p", "prune_observations", "densify_panel"]


def explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _unpartitioned(arguments: str) -> bool:
    """Window arguments list the expressions, then the partition keys, then the ordering, omitting empty
    lists; the window is unpartitioned when the list after the expressions is already an ordering."""
    parts = arguments.split("], [")
    return len(parts) < 2 or " ASC" in parts[1] or " DESC" in parts[1]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    from wqflow.plans import preparation, trends

    d = os.path.join(data_root, "sf0.001")
    fn = {"harmonise_frame": preparation.harmonise_frame, "trend_analysis": trends.trend_frame}.get(name) or job(name)
    plan = explain(fn(spark, d) if name != "censor_limits" else fn(spark, d, 0.7))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"
    # Every window over fact rows is partitioned, so no window gathers a whole table into one task.
    for block in plan.split("\n\n"):
        if ") Window" in block.split("\n")[0]:
            args = [line for line in block.split("\n") if line.startswith("Arguments:")]
            assert args and not _unpartitioned(args[0]), f"{name}: {args}"
    # A nested-loop join may only test rows against a broadcast lookup (semi or anti join), never multiply them.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line and "(" in line and "+-" in line:
            assert ("LeftSemi" in line or "LeftAnti" in line) and "BuildRight" in line, f"{name}: {line.strip()}"


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = explain(job("clip_period")(spark, d))
    assert "PushedFilters: [IsNotNull(sample_dt)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "retrieved_at" not in read_schema and "medium_cd" not in read_schema


def test_window_check_detects_an_unpartitioned_window(spark, data_root):
    plan = explain(job("order_rivers_by_area")(spark, os.path.join(data_root, "sf0.001")))
    args = [line for block in plan.split("\n\n") if ") Window" in block.split("\n")[0]
            for line in block.split("\n") if line.startswith("Arguments:")]
    assert args and _unpartitioned(args[0])


def _join_kind(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "broadcast" if "BroadcastHashJoin" in plan else "shuffle" if "SortMergeJoin" in plan else plan


def test_crosswalk_is_broadcast_by_the_planner(spark, data_root):
    """No hint is set, yet the small lookup is broadcast and the samples aren't shuffled."""
    from wqflow.plans.preparation import code_to_analyte

    plan = explain(code_to_analyte(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "ResolvedHint" not in plan


def test_busy_stations_can_be_split_when_site_info_is_attached(spark, data_root):
    from wqflow.plans.preparation import attach_site_info

    assert "RightOuter" not in explain(attach_site_info(spark, f"{data_root}/sf0.01"))


def test_a_wide_matrix_is_built_from_its_entries(spark):
    """Grouping holds the entries of each row, not a place for every column, and moves them once."""
    from wqflow.operators.matrices import to_wide

    long = spark.createDataFrame(
        [("A", 1, "x", 1.0, True), ("A", 1, "y", 2.0, None), ("A", 1, "y", None, False), ("A", 2, "other", 3.0, True), ("B", 1, None, 4.0, True)],
        "site string, day int, name string, value double, flag boolean")
    wide = to_wide(long, ["site", "day"], "name", {"v": "value", "f": "flag"}, ["x", "y", "z"])
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "pivotfirst" not in plan
    assert plan.count("Exchange ") == 1
    assert wide.columns == ["site", "day", "vx", "fx", "vy", "fy", "vz", "fz"]
    none = (None,) * 6
    assert sorted(tuple(r) for r in wide.collect()) == [
        ("A", 1, 1.0, True, 2.0, False, None, None), ("A", 2, *none), ("B", 1, *none)]


def test_nutrient_pairings_read_only_rows_that_they_may_use(spark, data_root, monkeypatch):
    from wqflow.plans import preparation

    plans, publish = [], preparation.publish

    def noted(spark, df, name):
        plans.append(explain(df))
        return publish(spark, df, name)

    monkeypatch.setattr(preparation, "publish", noted)
    preparation.harmonise_observations(spark, f"{data_root}/sf0.001")
    read = [line for line in plans[0].splitlines() if line.startswith("PartitionFilters") and "nutrient" in line]
    assert [sum(f"= {name})" in line for line in read) for name in ("phosphorus", "nitrogen")] == [2, 2]


def test_odd_rows_are_kept_once_and_paired_as_before(spark, data_root):
    from wqflow.operators import observations as ob
    from wqflow.plans import preparation

    named = lambda name, fraction, value: {"characteristic_name": name, "result_sample_fraction_text": fraction,
                                           "result_measure_value": value, "result_measure_unit_code": "mg/l as P"}
    made_up = [named("Phosphorus", "Total", "3"), named("Phosphorus", "Total", "3"), named("Phosphorus", "Dissolved", "1"),
               named("Phosphorus", None, "9"), named(None, "Total", "5"), named(ob.NO23_NAME, "Total", "2"),
               named(ob.TKN_NAME, "Total", "4"), named(ob.TKN_NAME, None, None), named("Chloride", "Total", "7")]
    union = ob.portal_to_observations(B.wqp(spark, *made_up))
    once = preparation._deduped_by_nutrient(union)
    assert sorted(map(str, once.select(*ob.OBS_COLUMNS).collect())) == sorted(
        map(str, ob.dedupe_observations(union).select(*ob.OBS_COLUMNS).collect()))
    derived = preparation.harmonise_frame(spark, f"{data_root}/sf0.001", once).where(F.col("source_rank") == ob.DERIVED)
    assert sorted((r.characteristic, r.result or 0) for r in derived.collect()) == [
        (ob.TN_NAME, 0), (ob.TN_NAME, 6), ("Phosphorus", 2)]


def test_trend_statistics_move_months_but_no_slopes(spark):
    import datetime as dt

    from wqflow.operators.trends import trend_analysis

    days = [(site, name, dt.date(year, month, 1), float(year * month % 7)) for site in ("A", None) for name in ("x", None)
            for year in (2009, 2010, 2011) for month in (1, 2)]
    odd = [("A", "x", None, 5.0), ("A", "x", dt.date(2012, 1, 1), None), ("B", "x", None, None), ("C", "x", dt.date(1950, 1, 1), 1.0)]
    trends = trend_analysis(spark.createDataFrame(days + odd, "site_id string, analysis_name string, sample_date date, value double"))
    # Once to thin values to months, once to gather the months of each series.
    assert trends._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    # Values are 0, 1, 2 in January and 0, 2, 4 in February.
    got = {(r.site, r.parameter, r.start_yr): (r.sen_slope, r.mk_s, r.n_months) for r in trends.collect()}
    assert got == {(site, name, start): (1.5, 6, 6) for site in ("A", None) for name in ("x", None) for start in (1978, 2008)}
