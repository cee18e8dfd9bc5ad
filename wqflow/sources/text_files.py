"""Reading exported text files: lines that know their place, quoted records, and named fields.

Files lie in one folder, or each in a folder of its own called ``file_name=<name>``, as Spark writes them.  Lines end in
LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A field that follows a comma: in quotes, where quotes are doubled, or as it stands.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _named(files: DataFrame) -> Column:
    name = files["file_name"] if "file_name" in files.columns else F.col("_metadata.file_name")
    return name.cast("string").alias("file_name")


def read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Every file as a whole, for small files: ``file_name``, ``body``."""
    files = spark.read.text(folder, wholetext=True)
    return files.select(_named(files), F.col("value").alias("body"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files: ``file_name``, ``block`` (where in the file a task began to read), ``place``, ``line``.

    Large files are read in blocks by many tasks; ``block`` and ``place`` together follow the order of the file.
    """
    files = spark.read.text(folder, lineSep="\n")
    return files.select(_named(files), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def without_return(line) -> Column:
    """A line without the carriage return of a CRLF line end."""
    return F.regexp_replace(line, "\r$", "")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of files without quoting, numbered from 1 in each file: ``file_name``, ``number``, ``line``, ``header``.

    ``header`` is the file's first line.  Only the blocks of a file, not its lines, are ordered in one task.
    """
    blocks = lines.groupBy("file_name", "block").agg(F.count("*").alias("lines"), F.min_by("line", "place").alias("top"))
    in_file, in_block = Window.partitionBy("file_name").orderBy("block"), Window.partitionBy("file_name", "block").orderBy("place")
    blocks = blocks.select("file_name", "block", (F.sum("lines").over(in_file) - F.col("lines")).alias("before"),
                           F.first("top").over(in_file).alias("header"))
    return lines.withColumn("here", F.row_number().over(in_block)).join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("here")).alias("number"), without_return("line").alias("line"),
        without_return("header").alias("header"))


def csv_records(lines: DataFrame) -> DataFrame:
    """Records of comma-separated files: ``file_name``, ``number`` (the header has 1), ``record``, ``fields``, ``names``.

    A line break inside quotes belongs to the field.  Whether a line begins inside quotes depends on all lines before
    it, so each file is followed from its start by one task, which reads it as a stream and spills what it can't hold.
    """
    earlier = Window.partitionBy("file_name").orderBy("block", "place")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    before = F.coalesce(F.sum(quotes).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.withColumn("begins", (before % 2 == 0).cast("long"))
    marked = marked.withColumn("number", F.sum("begins").over(earlier)).withColumn("header", F.first("line").over(earlier))
    record = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "place", "line"))), lambda x: x["line"]), "\n")
    records = marked.groupBy("file_name", "number").agg(without_return(record).alias("record"), without_return(F.first("header")).alias("header"))
    return records.select("file_name", "number", "record", csv_fields("record").alias("fields"), csv_fields("header").alias("names"))


def csv_fields(record) -> Column:
    """The fields of a record, without their quotes; empty fields are NULL."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(1))
    plain = F.transform(fields, lambda x: F.when(x.startswith('"'), F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))
    return F.transform(plain, lambda x: F.nullif(x, F.lit("")))


def field(name: str, names="names", fields="fields") -> Column:
    """The field under a column name; NULL if the file has no such column."""
    return F.get(fields, F.array_position(names, F.lit(name)).cast("int") - 1)


def full_date(text) -> Column:
    """A real date written as yyyy-MM-dd; NULL for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
