"""Back-filling the model-input matrix from the legacy archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wqflow.functions.values import five_digit_code, parse_number
from wqflow.operators.clean import recode_column

STATE_PROGRAM = "21STAMB"

# Parameter codes back-filled from the archive.
BACKFILL_CODES = ("00530", "00535", "00600", "00610", "00625", "00630", "00665", "00666", "00667",
                  "00946", "80154", "99220", "01045", "01046")
# The archive only needs the chloride recode.
LEGACY_RECODES = {940: 99220}


def program_rows(legacy: DataFrame, agency: str = STATE_PROGRAM) -> DataFrame:
    """The state program's rows with a start date: station trimmed, result parsed."""
    return (legacy.filter((F.col("agency") == agency) & F.col("start_date").isNotNull())
            .withColumns({"station": F.trim("station"), "result": parse_number("result_value")}))


def legacy_to_gage(legacy: DataFrame, sites: DataFrame, agency: str = STATE_PROGRAM) -> DataFrame:
    """Rows taken at a gage, plus rows from a sampling site whose gage differs, re-keyed to that gage."""
    rows = program_rows(legacy, agency)
    gages = sites.filter(F.col("usgs_gage").isNotNull()).select(F.col("usgs_gage").alias("__g")).distinct()
    at_gage = (rows.join(gages, F.col("station") == F.col("__g"), "left_semi")
               .withColumn("gage_id", F.col("station")))
    moved = sites.filter(F.col("usgs_gage").isNotNull() & F.col("usgs_code").isNotNull()
                         & (F.col("usgs_gage") != F.col("usgs_code"))).select(
        F.col("usgs_code").alias("__code"), F.col("usgs_gage").alias("gage_id"))
    at_site = rows.join(moved, F.col("station") == F.col("__code"), "inner")
    cols = ["gage_id", "station", F.col("param").alias("parm_cd"), "start_date", "result", "remark"]
    return at_gage.select(*cols).unionByName(at_site.select(*cols))


def recover_mislabelled_stations(legacy: DataFrame, sites: DataFrame, aliases: DataFrame,
                                 agency: str = STATE_PROGRAM) -> DataFrame:
    """Rows filed under a station code with blanks for the hyphen, or a retired alias, re-keyed to the gage."""
    rows = program_rows(legacy, agency).withColumn("__code", F.regexp_replace("station", " +", "-"))
    state = (aliases.filter(F.col("id_kind") == "state")
             .select(F.col("from_id").alias("__from"), F.col("to_id").alias("__to")))
    rows = (rows.join(state, F.col("__code") == F.col("__from"), "left")
            .withColumn("__code", F.coalesce("__to", "__code")))
    gaged = sites.filter(F.col("usgs_gage").isNotNull()).select(
        F.col("station_code").alias("__station"), F.col("usgs_gage").alias("gage_id"))
    return (rows.join(gaged, F.col("__code") == F.col("__station"), "inner")
            .select("gage_id", "station", F.col("param").alias("parm_cd"), "start_date", "result"))


def route_keys(sites: DataFrame, aliases: DataFrame) -> DataFrame:
    """(route, station key, gage) for the three re-keying routes, built from the registry and aliases.

    Each key appears as often as the route's own join would match it: a gage once
    (the at-gage route is a semi join), a sampling site once per registry row that
    moves it to a different gage, and a repaired station code once per gage its
    alias target (or the code itself, when it is no alias) leads to.
    """
    gaged = sites.filter(F.col("usgs_gage").isNotNull())
    at_gage = gaged.select(F.lit("gage").alias("route"), F.col("usgs_gage").alias("key"),
                           F.col("usgs_gage").alias("gage_id")).distinct()
    moved = gaged.filter(F.col("usgs_code").isNotNull() & (F.col("usgs_gage") != F.col("usgs_code"))).select(
        F.lit("site").alias("route"), F.col("usgs_code").alias("key"), F.col("usgs_gage").alias("gage_id"))
    codes = gaged.select(F.col("station_code"), F.col("usgs_gage").alias("gage_id"))
    state = aliases.filter(F.col("id_kind") == "state").select("from_id", "to_id")
    via_alias = (state.join(codes, F.coalesce(F.col("to_id"), F.col("from_id")) == F.col("station_code"), "inner")
                 .select(F.lit("code").alias("route"), F.col("from_id").alias("key"), "gage_id"))
    direct = (codes.join(state, F.col("station_code") == F.col("from_id"), "left_anti")
              .select(F.lit("code").alias("route"), F.col("station_code").alias("key"), "gage_id"))
    return at_gage.unionByName(moved).unionByName(via_alias).unionByName(direct)


def rekeyed_legacy(legacy: DataFrame, sites: DataFrame, aliases: DataFrame,
                   agency: str = STATE_PROGRAM) -> DataFrame:
    """Both re-keying routes together, with the archive's chloride recode and five-character codes.

    Gives the rows of ``legacy_to_gage`` plus those of ``recover_mislabelled_stations``
    while reading the archive once: each row offers its station (for the at-gage and
    moved-site routes) and its repaired code (for the mislabelled route) as keys, and
    one join against the small route table keeps every match.
    """
    rows = program_rows(legacy, agency)
    keys = F.array(F.struct(F.lit("gage").alias("route"), F.col("station").alias("key")),
                   F.struct(F.lit("site").alias("route"), F.col("station").alias("key")),
                   F.struct(F.lit("code").alias("route"),
                            F.regexp_replace("station", " +", "-").alias("key")))
    offered = rows.select("start_date", F.col("param").alias("parm_cd"), "result", F.inline(keys))
    both = offered.join(route_keys(sites, aliases), ["route", "key"], "inner").select(
        "gage_id", "start_date", "parm_cd", "result")
    return both.withColumn("parm_cd", five_digit_code(recode_column("parm_cd", LEGACY_RECODES)))


def legacy_gap_rows(rekeyed: DataFrame, model_input: DataFrame, codes=BACKFILL_CODES) -> DataFrame:
    """Back-fill-code rows with no modern value for the same gage, day and code."""
    modern = model_input.select(F.col("gage").alias("__g"), F.col("sample_date").alias("__d"),
                                F.col("parm_cd").alias("__c"))
    cond = ((F.col("gage_id") == F.col("__g")) & (F.col("start_date") == F.col("__d"))
            & (F.col("parm_cd") == F.col("__c")))
    return rekeyed.filter(F.col("parm_cd").isin(*codes)).join(modern, cond, "left_anti")


def pivot_legacy(gap_rows: DataFrame) -> DataFrame:
    """The first (smallest) non-missing value per gage, day and code, kept long."""
    return (gap_rows.filter(F.col("result").isNotNull())
            .groupBy("gage_id", "start_date", "parm_cd").agg(F.min("result").alias("value")))


TN, TKN, NO23, TP, DP, PP = "00600", "00625", "00630", "00665", "00666", "00667"


def fill_legacy_nutrients(pivoted: DataFrame) -> DataFrame:
    """Fill total nitrogen from its parts where missing; recompute particulate phosphorus.

    TN = TKN + NO23 only when TN is absent and both parts exist; PP = max(TP - DP, 0)
    where both exist, and any measured PP is discarded.  ``pivoted`` has one value
    per gage, day and code, so each gage-day holds at most one row per code: the
    day's rows are gathered in one aggregate and the kept, filled and recomputed
    rows are emitted from it, reading ``pivoted`` once.
    """
    def code_value(code):
        return F.max(F.when(F.col("parm_cd") == code, F.col("value")))

    day = pivoted.groupBy("gage_id", "start_date").agg(
        F.collect_list(F.struct("parm_cd", "value")).alias("__rows"),
        code_value(TN).alias("tn"), code_value(TKN).alias("tkn"), code_value(NO23).alias("no23"),
        code_value(TP).alias("tp"), code_value(DP).alias("dp"))
    kept = F.filter("__rows", lambda r: r["parm_cd"] != PP)
    filled_tn = F.when(F.col("tn").isNull() & F.col("tkn").isNotNull() & F.col("no23").isNotNull(),
                       F.array(F.struct(F.lit(TN).alias("parm_cd"), (F.col("tkn") + F.col("no23")).alias("value"))))
    pp = F.when(F.col("tp").isNotNull() & F.col("dp").isNotNull(),
                F.array(F.struct(F.lit(PP).alias("parm_cd"),
                                 F.greatest(F.col("tp") - F.col("dp"), F.lit(0.0)).alias("value"))))
    empty = F.array().cast("array<struct<parm_cd:string,value:double>>")
    rows = F.concat(kept, F.coalesce(filled_tn, empty), F.coalesce(pp, empty))
    return (day.select("gage_id", "start_date", F.explode(rows).alias("__r"))
            .select("gage_id", "start_date", "__r.parm_cd", "__r.value"))


def merge_legacy_modern(legacy: DataFrame, modern: DataFrame, merge: str = "row") -> DataFrame:
    """One set of values per gage-day.

    ``merge='row'``: a gage-day with any legacy row keeps only its legacy rows.
    ``merge='cell'``: per gage, day and code the legacy value wins over the modern one.
    """
    leg = legacy.select(F.col("gage_id").alias("gage"), F.col("start_date").alias("sample_date"), "parm_cd",
                        "value", F.lit(None).cast("string").alias("remark"), F.lit("legacy").alias("source"))
    mod = modern.select("gage", "sample_date", "parm_cd", "value", "remark", F.lit("modern").alias("source"))
    if merge == "cell":
        return mod.join(leg.select("gage", "sample_date", "parm_cd"), ["gage", "sample_date", "parm_cd"],
                        "left_anti").unionByName(leg)
    days = leg.select("gage", "sample_date").distinct()
    return mod.join(days, ["gage", "sample_date"], "left_anti").unionByName(leg)


def overlapping_site_days(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    """Gage-days present in both the legacy and the modern model input."""
    return (legacy.select(F.col("gage_id").alias("gage"), F.col("start_date").alias("sample_date"))
            .intersect(modern.select("gage", "sample_date")))
