"""Loading exported text files: each job takes (spark, folder), where the folder holds files of one kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wqflow.functions.values import KG_PER_LB, M3_PER_FT3, parse_number
from wqflow.sources.sinks import publish, report, scratch_tables
from wqflow.sources.text_files import (csv_records, field, full_date, numbered_lines, read_bodies, read_lines)

#: Columns of the results table and the export columns that they come from.
PORTAL_COLUMNS = {
    "site_id": "MonitoringLocationIdentifier", "activity_id": "ActivityIdentifier", "activity_type": "ActivityTypeCode",
    "media": "ActivityMediaName", "sample_date": "ActivityStartDate", "sample_time": "ActivityStartTime/Time",
    "characteristic": "CharacteristicName", "fraction": "ResultSampleFractionText", "unit": "ResultMeasure/MeasureUnitCode",
    "result": "ResultMeasureValue", "detection_limit": "DetectionQuantitationLimitMeasure/MeasureValue",
    "comment": "ResultCommentText"}

USGS_COLUMNS = {"agency_cd": "agency_cd", "site_no": "site_no", "sample_dt": "sample_dt", "sample_tm": "sample_tm",
                "medium_cd": "medium_cd", "lab_comment": "sample_lab_cm_tx", "parm_cd": "parm_cd", "remark_cd": "remark_cd",
                "result_va": "result_va"}

ARCHIVE_COLUMNS = ("agency", "station", "param", "start_date", "start_time", "end_date", "end_time", "result_value", "remark",
                   "huc", "primary_activity", "secondary_activity")

#: Report unit of each unit in load files, and how much of it one unit is.
REPORT_UNITS = {"kg": ("pound", 1 / KG_PER_LB), "lb": ("pound", 1.0), "kt": ("pound", 1e6 / KG_PER_LB),
                "cms": ("cubic feet per second", 1 / M3_PER_FT3)}

MEMBERS = ("array<struct<gage_id string, river string, location string, scale_factor double, upstream_gage string, "
           "nested boolean>>")


def load_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy archive: tab-separated fields padded with blanks, below a header and a line of dashes.

    Keeps the lines with a numeric result and a start date.  Blank fields are NULL.
    """
    lines = numbered_lines(read_lines(spark, folder)).where("number > 2")
    names = F.transform(F.split("header", "\t"), lambda x: F.trim(x))
    fields = F.transform(F.split("line", "\t"), lambda x: F.nullif(F.trim(x), F.lit("")))
    text = lines.select(names.alias("names"), fields.alias("fields")).select(*[field(c).alias(c) for c in ARCHIVE_COLUMNS])
    typed = text.select(*[{"param": F.col("param").try_cast("int"), "start_date": full_date("start_date"), "end_date": full_date("end_date"),
                           "result_value": parse_number("result_value")}.get(c, F.col(c)).alias(c) for c in ARCHIVE_COLUMNS])
    return publish(spark, typed.withColumnRenamed("result_value", "result").where(
        "result IS NOT NULL AND start_date IS NOT NULL"), "archive_files")


def load_portal_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load result exports from CSV files, whose columns may differ in order, into one typed table.

    Records with too few or too many fields go to the stored table ``portal_export_quarantine`` with their file.
    """
    with scratch_tables(spark) as scratch:
        records = scratch(csv_records(read_lines(spark, folder)).where("number > 1").withColumn(
            "whole", F.size("fields") == F.size("names")), "records")
        damaged = publish(spark, records.where("NOT whole").select("file_name", "number", "record", F.concat(
            F.size("fields"), F.lit(" fields under "), F.size("names"), F.lit(" names")).alias("reason")), "portal_export_quarantine")
        typed = {"sample_date": full_date, "result": parse_number, "detection_limit": parse_number}
        columns = [typed.get(name, lambda text: text)(field(source)).alias(name) for name, source in PORTAL_COLUMNS.items()]
        out = publish(spark, records.where("whole").select("file_name", *columns), "portal_exports")
    report("load_portal_exports", {"quarantined": damaged.count(), "loaded": out.count()})
    return out


def load_usgs_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load sample exports from tab-separated files without quoting, and reject files that are something else.

    A file whose first line, comments and empty lines aside, names no ``site_no`` is listed in the stored table
    ``usgs_export_rejects`` and adds no rows.
    """
    lines = read_lines(spark, folder).where(r"line NOT LIKE '#%' AND line NOT IN ('', '\r')")
    numbered = numbered_lines(lines).select("file_name", "number", "line", F.split("header", "\t").alias("names"), F.transform(
        F.split("line", "\t"), lambda x: F.nullif(x, F.lit(""))).alias("fields"))
    known = F.array_contains("names", "site_no")
    with scratch_tables(spark) as scratch:
        numbered = scratch(numbered, "lines")
        rejects = publish(spark, numbered.where((F.col("number") == 1) & ~known).select("file_name", F.concat(
            F.lit("no column site_no in: "), F.substr("line", F.lit(1), F.lit(100))).alias("reason")), "usgs_export_rejects")
        typed = {"sample_dt": full_date, "result_va": parse_number}
        columns = [typed.get(name, lambda text: text)(field(source)).alias(name) for name, source in USGS_COLUMNS.items()]
        out = publish(spark, numbered.where(known & (F.col("number") > 2)).select("file_name", *columns).where("sample_dt IS NOT NULL"),
                      "usgs_exports")
    for row in rejects.collect():
        report("load_usgs_exports", {"rejected": row["file_name"], "reason": row["reason"]})
    return out


def load_annual_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load annual loads from CSV files whose headers read 'name [unit]', as long rows in file and report units."""
    records = csv_records(read_lines(spark, folder)).where("number > 1")
    cells = records.select("file_name", field("site").alias("site"), field("year").try_cast("int").alias("year"), "fields",
                           F.posexplode("names").alias("at", "name")).where("name NOT IN ('site', 'year')")
    unit = F.nullif(F.regexp_extract("name", r"\[(.*)\]$", 1), F.lit(""))
    cells = cells.select("file_name", "site", "year", F.when(unit.isNull(), F.col("name")).otherwise(
        F.regexp_replace("name", r" ?\[.*\]$", "")).alias("parameter"), unit.alias("unit"), parse_number(F.get("fields", "at")).alias("value"))
    factor, name = F.lit(1.0), F.col("unit")
    for source, (target, times) in REPORT_UNITS.items():
        factor = F.when(F.col("unit") == source, times).otherwise(factor)
        name = F.when(F.col("unit") == source, target).otherwise(name)
    return publish(spark, cells.withColumns({"report_value": F.col("value") * factor, "report_unit": name}), "annual_files")


def load_network_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load network members from JSON files, each a list of members, with their places in the list from 1."""
    members = read_bodies(spark, folder).select("file_name", F.posexplode(F.from_json("body", MEMBERS)).alias("at", "member"))
    return members.select("file_name", (F.col("at") + 1).alias("position"), "member.gage_id", "member.river", "member.location",
                          F.concat("member.river", F.lit(" "), "member.location").alias("label"), "member.scale_factor",
                          "member.upstream_gage", "member.nested")
