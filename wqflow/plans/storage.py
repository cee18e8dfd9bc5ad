"""Rebuilding the stored tables that later jobs read by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wqflow.plans.matrices import backfill_legacy, pivot_values_flags
from wqflow.plans.preparation import harmonise_observations
from wqflow.sources.sinks import publish, published_together, read_published, without_intermediates

#: Stored tables and the column that names their sites.
STORED = {"observations": "site_id", "site_values": "site_id", "model_input": "gage"}


def rebuild_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the observations, site values and model input, and list what is stored then.

    The three tables replace their predecessors together, after all of them are complete, so a later job never meets
    tables of different runs, and a failed run changes nothing.  Intermediates are removed at the end.
    """
    with without_intermediates(), published_together(spark):
        harmonise_observations(spark, data_dir)
        publish(spark, pivot_values_flags(spark, data_dir), "site_values")
        backfill_legacy(spark, data_dir)
    listed = [read_published(spark, name).agg(F.count("*").alias("n_rows"), F.countDistinct(site).alias("n_sites"),
                                              F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"))
              .select(F.lit(name).alias("table_name"), "*") for name, site in STORED.items()]
    return listed[0].unionByName(listed[1]).unionByName(listed[2])
