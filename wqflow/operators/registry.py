"""Comparing two issues of the station registry before the newer one is adopted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wqflow.operators.legacy import STATE_PROGRAM, program_rows


def archive_gages(sites: DataFrame) -> DataFrame:
    """Each station number of the archive with the gages that a registry assigns it to: itself, if a gage, and its site's."""
    gage = F.col("usgs_gage").alias("gage_id")
    return (sites.where("usgs_gage is not null")
            .select(F.explode(F.array("usgs_gage", "usgs_code")).alias("station"), gage)
            .where("station is not null").distinct())


def archive_impact(legacy: DataFrame, sites: DataFrame, revised: DataFrame, agency: str = STATE_PROGRAM) -> DataFrame:
    """Archive rows that each gage has, gains and loses per parameter code when ``revised`` replaces ``sites``.

    A row's gages depend on its station number alone, so the archive is counted per number before it meets the registries.
    """
    counts = program_rows(legacy, agency).groupBy("station", F.col("param").alias("parm_cd")).agg(F.count("*").alias("n"))
    before = archive_gages(sites).withColumn("before", F.lit(True))
    after = archive_gages(revised).withColumn("after", F.lit(True))
    either = before.join(after, ["station", "gage_id"], "full")
    total = lambda rows, name: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).alias(name)
    was, will = F.col("before").isNotNull(), F.col("after").isNotNull()
    return counts.join(either, "station").groupBy("gage_id", "parm_cd").agg(
        total(was, "n_before"), total(will, "n_after"), total(will & ~was, "n_gained"), total(was & ~will, "n_lost"))


def registry_changes(sites: DataFrame, revised: DataFrame) -> DataFrame:
    """Stations that were added, dropped or given other gages, with their gages in both issues."""
    both = sites.select("station_code", "usgs_gage", F.lit(False).alias("new")).unionByName(
        revised.select("station_code", "usgs_gage", F.lit(True).alias("new")))
    gages = lambda new: F.array_sort(F.collect_set(F.when(F.col("new") == new, F.col("usgs_gage"))))
    change = F.when(~F.col("listed_before"), "added").when(~F.col("listed_after"), "dropped").when(
        F.col("gages_before") != F.col("gages_after"), "other gage")
    return (both.groupBy("station_code").agg(
        F.bool_or(~F.col("new")).alias("listed_before"), F.bool_or("new").alias("listed_after"),
        gages(False).alias("gages_before"), gages(True).alias("gages_after"))
        .withColumn("change", change).where("change is not null")
        .select("station_code", "change", "gages_before", "gages_after"))
