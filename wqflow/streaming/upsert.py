"""Merging portal result exports into a stored results table with Structured Streaming.

Exports arrive in order of export time as numbered folders of Parquet files, ``export=001`` and so on.  Each is applied
as one stream of its own, in the order of the numbers.  The stored table has one row per result key and is split into
parts by station.  An export is merged with the parts that hold its stations, and only these are written again, to a
folder of their own.  An entry in the progress table then makes them the current ones, all at once, and says up to which
export time the table goes.

A run that ends before the entry leaves the table as it was, and the export is merged again; after it, the export isn't
pending any more.  So none is lost or applied twice, and readers never see half an export.  Files are never changed or
deleted: ``replaced_parts`` lists what no longer belongs to the table.

The winner per key is the row with the latest export time, then the greatest value text (NULL lowest).  That choice
doesn't depend on how rows are split into exports.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RESULT_KEY = ("monitoring_location_identifier", "activity_identifier", "characteristic_name",
              "result_sample_fraction_text", "result_measure_unit_code")
PAYLOAD = ("activity_start_date", "result_measure_value", "detection_limit_value", "retrieved_at")
TABLE = (", ".join(f"{c} string" for c in RESULT_KEY) + ", activity_start_date date, result_measure_value string, "
         "detection_limit_value double, retrieved_at timestamp_ntz")
PROGRESS = "applied_through timestamp_ntz, rows long, export long, folder string, parts array<int>, part_rows array<long>"

#: Number of parts of a stored table.  It must stay the same for the life of the table.
PARTS = 64

#: A part with more rows than this is merged in several slices, so that tasks can share it.
SLICE_ROWS = 1_000_000


def winner_order():
    """Latest export first, then the greatest value text; NULL value text ranks lowest."""
    return F.struct(F.col("retrieved_at"), F.col("result_measure_value").isNotNull(),
                    F.col("result_measure_value"), F.col("detection_limit_value").isNotNull(),
                    F.col("detection_limit_value"), F.col("activity_start_date"))


def current_rows(rows: DataFrame, key=RESULT_KEY) -> DataFrame:
    """One row per result key: the winner among ``rows`` (NULL key parts compare equal)."""
    key = list(key)
    cols = [c for c in PAYLOAD if c not in key]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*cols), winner_order()).alias("__w"))
            .select(*key, *[F.col(f"__w.{c}").alias(c) for c in cols]))


def _merge_export(store_dir: str, export: int, parts: int):
    part = F.pmod(F.hash("monitoring_location_identifier"), F.lit(parts))

    def merge(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        arrived = batch.groupBy(part.alias("part")).agg(F.max("retrieved_at").alias("latest"), F.count("*").alias("n"))
        seen = arrived.agg(F.max("latest").alias("applied_through"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                           F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("parts")).first()
        touched = sorted(seen["parts"])
        versions = _versions(spark, store_dir).where("current").where(F.col("part").isin(touched)).collect()
        stored = _read_parts(spark, versions)
        rows = stored.unionByName(batch.select(*stored.columns)).withColumn("part", part)
        folder = f"export={export:03d}-{uuid.uuid4().hex}"
        held = {v["part"]: _rows_held(spark, v) for v in versions}
        largest = max((seen["parts"][p] + held.get(p, 0) for p in touched), default=0)
        piece = F.pmod(F.xxhash64(*RESULT_KEY), F.lit(largest // SLICE_ROWS + 1))
        # Rows move once, before winners are chosen, and so lie by part already when they are written.
        placed = rows.withColumn("slice", piece).repartition("part", "slice")
        # The next merge sizes its slices by the rows of each part, counted here: a bin for each part makes them exact.
        written, by_part = Observation(), F.histogram_numeric(F.col("part").cast("double"), F.lit(max(parts, 2)))
        current_rows(placed, ("part", "slice", *RESULT_KEY)).drop("slice").observe(written, by_part.alias("bins")).write.partitionBy(
            "part").parquet(f"{store_dir}/table/{folder}")
        n = Counter()
        for center, count in written.get["bins"] or []:
            n[round(center)] += round(count)
        record_progress(spark, store_dir, (seen["applied_through"], seen["rows"], export, folder, touched, [n[p] for p in touched]))
    return merge


def record_progress(spark: SparkSession, store_dir: str, *entries: tuple) -> None:
    """Enter exports as applied, which makes the parts that they have written the current ones."""
    spark.createDataFrame(list(entries), PROGRESS).write.mode("append").parquet(f"{store_dir}/progress")


def _versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every version of every part, with its ``path``, its number of rows ``n`` and whether it is ``current``."""
    newest = F.max("export").over(Window.partitionBy("part"))
    path = F.concat(F.lit(f"{store_dir}/table/"), "folder", F.lit("/part="), "part")
    return (spark.read.schema(PROGRESS).parquet(f"{store_dir}/progress")
            .select("export", "folder", "part_rows", F.posexplode("parts").alias("i", "part"))
            .select("part", path.alias("path"), F.get("part_rows", "i").alias("n"), (F.col("export") == newest).alias("current")))


def _rows_held(spark: SparkSession, version: Row) -> int:
    """Rows of a part.  Entries of tables from before the counts were kept have none, so such a part is counted."""
    return spark.read.schema(TABLE).parquet(version["path"]).count() if version["n"] is None else version["n"]


def _read_parts(spark: SparkSession, versions: list[Row]) -> DataFrame:
    paths = [version["path"] for version in versions]  # at most one for each part
    return spark.read.schema(TABLE).parquet(*paths) if paths else spark.createDataFrame([], TABLE)


def pending_exports(spark: SparkSession, exports_dir: str, store_dir: str, schema) -> Iterator[int]:
    """Numbers of the exports with rows that the progress table doesn't list, in order.

    Exports are found by their files, which aren't read.  Only the next one is opened, to see whether it has rows.
    """
    record_progress(spark, store_dir)  # no entry, but the table exists from now on
    files = spark.read.format("binaryFile").load(exports_dir)
    if "export" in files.columns:  # otherwise none has arrived
        applied = spark.read.schema(PROGRESS).parquet(f"{store_dir}/progress").select("export")
        for row in files.select("export").distinct().join(applied, "export", "left_anti").orderBy("export").collect():
            if not spark.read.schema(schema).parquet(f"{exports_dir}/export={row['export']:03d}").isEmpty():
                yield row["export"]


def run_upsert(spark: SparkSession, exports_dir: str, store_dir: str, checkpoint_dir: str, schema,
               most: int | None = None, parts: int = PARTS) -> int:
    """Apply the exports not yet applied, at most ``most`` of them, in order; returns how many were applied."""
    exports = list(islice(pending_exports(spark, exports_dir, store_dir, schema), most))
    columns = StructType([field for field in schema if field.name != "export"])
    for export in exports:
        stream = spark.readStream.schema(columns).parquet(f"{exports_dir}/export={export:03d}")
        (stream.writeStream.foreachBatch(_merge_export(store_dir, export, parts))
         .option("checkpointLocation", f"{checkpoint_dir}/export={export:03d}")
         .trigger(availableNow=True).start().awaitTermination())
    return len(exports)


def read_current(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored results table as of the last applied export: one row per key."""
    return _read_parts(spark, _versions(spark, store_dir).where("current").collect())


def replaced_parts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Folders (``path``) of parts that a later export has replaced; delete them once no job reads them any more."""
    return _versions(spark, store_dir).where("not current").select("path")


def applied_through(spark: SparkSession, store_dir: str):
    """The latest export time applied so far (from the progress table)."""
    return spark.read.schema(PROGRESS).parquet(f"{store_dir}/progress").agg(F.max("applied_through")).first()[0]
