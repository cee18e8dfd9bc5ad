"""Cutting the annual-load data release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wqflow.operators import loads as ld
from wqflow.operators import release as rl
from wqflow.sources import tables as T
from wqflow.sources.sinks import publish


def _t(spark, data_dir, name):
    return T.read_table(spark, data_dir, name)


def correct_annual_loads(spark: SparkSession, data_dir: str, blank_cells=()) -> DataFrame:
    """Long annual loads with listed cells blanked and iron rescaled."""
    return rl.correct_annual_loads(T.read_annual_loads(_t(spark, data_dir, "annual_loads")), blank_cells)


def attach_annual_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long annual loads with each gage's annual mean flow in m3/s."""
    flow = ld.annual_mean_flow(T.read_daily_series(_t(spark, data_dir, "daily_flow")))
    return rl.attach_annual_flow(T.read_annual_loads(_t(spark, data_dir, "annual_loads")), flow)


def name_release_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release names of the annual-load table's columns."""
    return rl.name_release_columns(_t(spark, data_dir, "annual_loads"))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-release profile of the annual-load table."""
    return rl.profile_table(_t(spark, data_dir, "annual_loads"))


def cut_release(spark: SparkSession, data_dir: str, blank_cells=(), first_year: int = 1976) -> DataFrame:
    """Correct, keep years from ``first_year``, rename, write the release CSV and return it read back."""
    table = _t(spark, data_dir, "annual_loads").filter(F.col("year") >= first_year)
    release = rl.to_release(rl.correct_load_columns(table, blank_cells))
    return publish(spark, release, "release_csv", fmt="csv", header="true")
