"""Writing tables to the shared store and reading them back.

``publish`` writes a result under a stable name, and ``read_published`` reads its newest version; ``published_together``
replaces several results at once, and ``superseded_versions`` lists what they have replaced.  ``store`` writes an
intermediate table that a returned plan still reads, until ``drop_intermediates`` or the end of the process removes it;
``scratch_tables`` does so for tables that a job needs only while it runs.

Only folders that were made in the same process are ever removed.
"""

from __future__ import annotations

import atexit
import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wqflow.session import new_table_path, storage_root

log = logging.getLogger("wqflow")

#: Folders of the intermediates that this process has made and not yet removed.
_intermediates: list[str] = []

#: Entries of finished versions that wait for the others of their group; None outside ``published_together``.
_waiting: list[dict] | None = None


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None,
                fmt: str = "parquet", **options) -> str:
    """Write a DataFrame as a new table folder and return its path (an existing folder is an error by default)."""
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)
    return path


def store(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a fresh table under the storage root and return the table read back.

    Reading the written table cuts the lineage, so later stages and retried tasks
    start from stored files instead of recomputing the whole plan.
    """
    path = new_table_path(spark, name)
    _intermediates.append(path)
    write_table(df, path, partition_by=partition_by)
    log.info("wrote %s to %s", name, path)
    # Read with the written schema so partition values keep their type (codes keep leading zeros).
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _remove(folders: list[str]) -> None:
    """Remove folders that this process has made."""
    context = SparkContext._active_spark_context
    if context is not None:
        for folder in folders:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def drop_intermediates(since: int = 0) -> None:
    """Remove the intermediates that ``store`` has written, from number ``since`` on.

    Results that read them must have been read or published by then.
    """
    _remove(_intermediates[since:])
    del _intermediates[since:]


@contextmanager
def without_intermediates() -> Iterator[None]:
    """Removes the intermediates that are stored inside the block when it ends, for jobs that publish their results."""
    since = len(_intermediates)
    try:
        yield
    finally:
        drop_intermediates(since)


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by=None, fmt: str = "parquet",
            **options) -> DataFrame:
    """Write ``df`` as the newest version of the stored table ``name`` and return it read back.

    Every version has a folder of its own and is entered in the table's list of versions once it is complete.  So a
    rerun replaces the table in one step, a failed write leaves the previous version in place, and plans that still
    read that version, even the one being written, are not disturbed.
    """
    path = write_table(df, new_table_path(spark, name), partition_by=partition_by, fmt=fmt, **options)
    entry = {"name": name, "version": path.rsplit("/", 1)[1], "columns": df.schema.json(), "format": fmt, "options": json.dumps(options)}
    if _waiting is None:
        _enter(spark, entry)
    else:
        _waiting.append(entry | {"path": path})
    log.info("published %s as %s", name, path)
    return _read_version(spark, name, entry)


def _enter(spark: SparkSession, entry: dict) -> None:
    """Make a finished version the newest one of its table."""
    columns = [F.lit(entry[c]).alias(c) for c in ("version", "columns", "format", "options")]
    spark.range(0, 1, 1, 1).select(*columns, F.current_timestamp().alias("written_at")).write.mode("append").parquet(
        _versions(spark, entry["name"]))


@contextmanager
def published_together(spark: SparkSession) -> Iterator[None]:
    """Tables published inside the block replace their predecessors when it ends, all of them or, on an error, none."""
    global _waiting
    if _waiting is not None:
        raise RuntimeError("tables are already being published together")
    _waiting = []
    try:
        yield
    except BaseException:
        unused, _waiting = _waiting, None
        _remove([entry["path"] for entry in unused])
        raise
    finished, _waiting = _waiting, None
    for entry in finished:
        _enter(spark, entry)


def _versions(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/wqflow/{name}/versions"


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete version of the stored table ``name``."""
    newest = spark.read.parquet(_versions(spark, name)).orderBy(F.desc("written_at"), "version").first()
    return _read_version(spark, name, newest)


def _read_version(spark: SparkSession, name: str, entry) -> DataFrame:
    schema = StructType.fromJson(json.loads(entry["columns"]))
    return (spark.read.format(entry["format"]).options(**json.loads(entry["options"])).schema(schema)
            .load(f"{storage_root(spark)}/wqflow/{name}/{entry['version']}").select(*(F.col("`" + c.replace("`", "``") + "`") for c in schema.names)))


def superseded_versions(spark: SparkSession, name: str) -> DataFrame:
    """Versions of ``name`` that a newer one has replaced: ``path`` and ``replaced_at``.

    Jobs that began before ``replaced_at`` may still read them.  Delete them once the longest job must have ended.
    """
    newer = Window.orderBy(F.desc("written_at"), "version")
    return (spark.read.parquet(_versions(spark, name)).withColumn("replaced_at", F.lag("written_at").over(newer))
            .where("replaced_at IS NOT NULL")
            .select(F.concat(F.lit(f"{storage_root(spark)}/wqflow/{name}/"), "version").alias("path"), "replaced_at"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Gives a function (df, name, partition_by) that writes an intermediate table and reads it back, for use inside the block.

    The tables lie in a folder that is made here, and removed with them when the block ends.  Columns that a table is
    partitioned by come last when it is read back.
    """
    folder = new_table_path(spark, "scratch")
    made = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = made.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(made)
    try:
        yield lambda df, name, partition_by=None: spark.read.schema(df.schema).parquet(
            write_table(df, f"{folder}/{name}", partition_by=partition_by))
    finally:
        files.delete(made, True)


def report(name: str, counts: dict) -> dict:
    """Log a job's row counts and return them."""
    log.info("%s: %s", name, ", ".join(f"{k}={v}" for k, v in counts.items()))
    return counts
