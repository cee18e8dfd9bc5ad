"""Preparing the river load model's input, checking its output, and the effect of a new station registry on the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wqflow.operators import load_model as lm
from wqflow.operators.registry import archive_impact, registry_changes
from wqflow.operators.release import correct_annual_loads
from wqflow.plans.matrices import model_input
from wqflow.plans.preparation import harmonise_observations
from wqflow.sources.sinks import publish
from wqflow.sources.tables import read_annual_loads, read_daily_series, read_table


def prepare_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per gage, day and parameter from all sources, with that day's flow.

    Stores ``load_model_samples`` and, as the model needs flow between the samples too, ``load_model_flow`` with every
    day of the gages that have samples.
    """
    samples = publish(spark, lm.gage_samples(harmonise_observations(spark, data_dir), read_table(spark, data_dir, "crosswalk"),
                                             read_table(spark, data_dir, "sites")), "load_model_samples")
    flow = lm.flow_days(read_daily_series(read_table(spark, data_dir, "daily_flow")))
    flow = publish(spark, flow.join(samples.select("gage").distinct(), "gage", "left_semi"), "load_model_flow")
    return samples.join(flow, ["gage", "sample_date"], "left").select(*samples.columns, "flow_cfs")


def check_model_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load model's annual loads against a plain estimate from samples and daily flow."""
    flow = lm.flow_days(read_daily_series(read_table(spark, data_dir, "daily_flow")))
    loads = correct_annual_loads(read_annual_loads(read_table(spark, data_dir, "annual_loads")))
    return lm.check_loads(model_input(spark, data_dir), flow, loads)


def registry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows that each gage would gain or lose with the next issue of the station registry.

    Stores the stations that it adds, drops or gives another gage as ``registry_changes``.
    """
    sites, revised = read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "sites_revised")
    publish(spark, registry_changes(sites, revised), "registry_changes")
    return archive_impact(read_table(spark, data_dir, "legacy_results"), sites, revised)
