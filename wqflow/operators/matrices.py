"""Site-by-day matrices: load-model input and the value/flag matrix, kept long until the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wqflow.functions.names import analysis_name
from wqflow.functions.values import nulls_last, parse_number
from wqflow.operators.censoring import censor_limits, cull_high_limits, encode_censored, recensor
from wqflow.operators.clean import clean_wqp
from wqflow.operators.lookup import analyte_to_code
from wqflow.sources.tables import STATION_PREFIX

PORTAL_ORDER = ("retrieved_at", "activity_identifier", "activity_start_time")


def cleaned_portal_values(results: DataFrame) -> DataFrame:
    """Cleaned portal rows with the group columns used by the limit operators and a parsed result."""
    c = clean_wqp(results)
    return c.withColumns({
        "site_id": F.col("monitoring_location_identifier"),
        "characteristic": F.col("characteristic_name"),
        "fraction": F.col("result_sample_fraction_text"),
        "unit": F.col("result_measure_unit_code"),
        "sample_date": F.col("activity_start_date"),
        "result": parse_number("result_measure_value"),
        "detection_limit": F.col("detection_limit_value"),
    })


def model_input_rows(results: DataFrame, crosswalk: DataFrame, sites: DataFrame,
                     prefix: str = STATION_PREFIX) -> DataFrame:
    """Cleaned portal rows at gaged registry stations with their code, value and remark."""
    enc = encode_censored(cleaned_portal_values(results))
    coded = analyte_to_code(enc, crosswalk)
    gages = sites.filter(F.col("usgs_gage").isNotNull()).select(
        F.concat(F.lit(prefix), F.col("station_code")).alias("__sid"), F.col("usgs_gage").alias("gage"))
    return (coded.join(gages, F.col("monitoring_location_identifier") == F.col("__sid"), "inner")
            .filter(F.col("parm_cd").isNotNull() & F.col("value").isNotNull()))


def pivot_model_input(results: DataFrame, crosswalk: DataFrame, sites: DataFrame,
                      remarks: str = "first", prefix: str = STATION_PREFIX) -> DataFrame:
    """Per gage, day and code, the first non-missing value and the remark of that same row.

    ``remarks='concat'`` joins the remarks of all same-day rows in order instead.
    The result is long (gage, sample_date, parm_cd, value, remark); ``to_wide``
    spreads it into p<code>/r<code> columns at the sink.
    """
    rows = model_input_rows(results, crosswalk, sites, prefix)
    key = ("gage", F.col("activity_start_date").alias("sample_date"), "parm_cd")
    order = nulls_last(*PORTAL_ORDER, "value")
    grouped = rows.groupBy(*key)
    if remarks == "concat":
        ordered = F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("remark").alias("r"))))
        return grouped.agg(F.min_by("value", order).alias("value"),
                           F.array_join(F.transform(ordered, lambda x: x["r"]), "").alias("remark"))
    return (grouped.agg(F.min_by(F.struct("value", "remark"), order).alias("__f"))
            .select("gage", "sample_date", "parm_cd", "__f.value", "__f.remark"))


def values_rows(results: DataFrame, quantile: float = 0.7, fill_nondetects: bool = False) -> DataFrame:
    """Cleaned portal rows, culled at and re-censored to the common limit, with analysis names."""
    obs = cleaned_portal_values(results)
    limits = censor_limits(obs, quantile)
    culled = cull_high_limits(obs, limits)
    return (recensor(culled, fill_nondetects=fill_nondetects)
            .withColumn("analysis_name", analysis_name("characteristic", "fraction")))


def pivot_values_flags(results: DataFrame, quantile: float = 0.7, fill_nondetects: bool = False) -> DataFrame:
    """Per site, day and analysis name, the first re-censored value and the flag of that row."""
    rows = values_rows(results, quantile, fill_nondetects).filter(F.col("value").isNotNull())
    order = nulls_last(*PORTAL_ORDER, "value", "flag")
    return (rows.groupBy("site_id", "sample_date", "analysis_name")
            .agg(F.min_by(F.struct("value", "flag"), order).alias("__f"))
            .select("site_id", "sample_date", "analysis_name", "__f.value", "__f.flag"))


def align_wide_schema(model_input: DataFrame) -> DataFrame:
    """The typed column set of the wide model-input matrix implied by the whole dataset.

    gage and sample_date first, then for every code present p<code> (double) and
    r<code> (string), codes ascending.  Only the distinct codes are ranked.
    """
    codes = model_input.select("parm_cd").distinct()
    ranked = codes.withColumn("__i", F.dense_rank().over(Window.orderBy("parm_cd")))
    cols = ranked.select(F.explode(F.array(
        F.struct(F.concat(F.lit("p"), "parm_cd").alias("column_name"), F.lit("double").alias("column_type"),
                 (F.col("__i") * 2 + 1).cast("int").alias("position")),
        F.struct(F.concat(F.lit("r"), "parm_cd").alias("column_name"), F.lit("string").alias("column_type"),
                 (F.col("__i") * 2 + 2).cast("int").alias("position")))).alias("c")).select("c.*")
    fixed = model_input.sparkSession.createDataFrame(
        [("gage", "string", 1), ("sample_date", "date", 2)], "column_name string, column_type string, position int")
    return fixed.unionByName(cols)


#: A matrix has at most this many names as columns.
MOST_NAMES = 10_000


def distinct_names(long_df: DataFrame, name: str, most: int = MOST_NAMES) -> list[str]:
    """The names that a long matrix has, ascending, to be its columns when spread; more than ``most`` are an error."""
    names = [r[0] for r in long_df.select(name).distinct().limit(most + 1).collect()]
    if len(names) > most:
        raise ValueError(f"{name} has more than {most} values, too many for the columns of a table")
    return sorted(names)


def distinct_labels(names: list[str]) -> dict[str, str]:
    """A column label per name: the name itself, numbered where an earlier name differs from it in case only."""
    labels, used = {}, set()
    for name in names:
        label, n = name, 2
        while label.lower() in used:
            label, n = f"{name} ({n})", n + 1
        used.add(label.lower())
        labels[name] = label
    return labels


def to_wide(long_df: DataFrame, key, name: str, values: dict, names: list) -> DataFrame:
    """Spread a long matrix into one column per name and value kind (a display pivot at the sink).

    ``values`` maps an output prefix to the long column it takes; ``names`` is the
    explicit column list (from ``align_wide_schema``), so no extra pass is needed.
    Absent names give NULL columns.

    A row's entries are gathered first and spread when it is written.  So the memory needed
    follows the entries present, not the number of rows times that of columns.
    """
    entry = F.struct(*[F.first(src, ignorenulls=True).alias(prefix) for prefix, src in values.items()])
    # Distributed by row key once, which serves both groupings.
    entries = long_df.repartition(*key).groupBy(*key, name).agg(entry.alias("__entry"))
    named = F.when(F.col(name).isNotNull(), F.struct(name, "__entry"))
    rows = entries.groupBy(*key).agg(F.map_from_entries(F.collect_list(named)).alias("__entries"))
    return rows.select(*key, *[F.col("__entries")[n][prefix].alias(f"{prefix}{n}") for n in names for prefix in values])


def conform_columns(wide: DataFrame, stored: list[tuple[str, str]]) -> DataFrame:
    """``wide`` with exactly the ``stored`` columns (name and type), in their order.

    Columns that it lacks are NULL, and those that aren't stored are left out; every row stays.
    """
    return wide.select(*[(F.col(f"`{name}`") if name in wide.columns else F.lit(None)).cast(kind).alias(name) for name, kind in stored])


def column_actions(long_df: DataFrame, key, name: str, prefix: str, stored: DataFrame) -> DataFrame:
    """What ``conform_columns`` does with each column when a long matrix is spread and fitted to the ``stored`` columns.

    ``key`` maps the key columns of the long matrix to their stored names.  Values are counted in the long form, so the
    wide matrix isn't read again.
    """
    rows = long_df.select(*[F.col(old).alias(new) for old, new in key.items()]).distinct()
    counts = rows.select([F.count(new).alias(new) for new in key.values()]).unpivot([], list(key.values()), "column_name", "n")
    counts = counts.unionByName(long_df.groupBy(F.concat(F.lit(prefix), name).alias("column_name")).agg(F.count("value").alias("n")))
    action = F.when(F.col("position").isNull(), "dropped").when(F.col("n").isNull(), "filled").otherwise("kept")
    return stored.join(counts, "column_name", "full").select(
        "column_name", action.alias("action"), "column_type", "position", F.coalesce("n", F.lit(0)).alias("n_values"))
