"""Detection limits: splitting, encoding, common limits, culling and re-censoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wqflow.sources.sinks import store


def split_censored(df: DataFrame, value: str = "result_va", remark: str = "remark_cd",
                   codes=("<",)) -> DataFrame:
    """A censoring remark moves the value to the detection limit and leaves the result missing."""
    censored = F.coalesce(F.col(remark).isin(*codes), F.lit(False))
    return df.withColumns({
        "result": F.when(~censored, F.col(value)),
        "detection_limit": F.when(censored, F.col(value)),
    })


def encode_censored(df: DataFrame, result: str = "result", limit: str = "detection_limit") -> DataFrame:
    """One value and a remark: the larger of result and limit, '<' when censored at the limit."""
    r, lim = F.col(result), F.col(limit)
    return df.withColumns({
        "value": F.greatest(r, lim),
        "remark": F.when(lim.isNotNull() & (r.isNull() | (r <= lim)), F.lit("<")).otherwise(F.lit("")),
    })


GROUP = ("site_id", "characteristic", "fraction", "unit")


def censor_limits(obs: DataFrame, quantile: float | None = None, group=GROUP,
                  limit: str = "detection_limit") -> DataFrame:
    """Common detection limit per group: the largest limit, or the lower quantile of the limits.

    With a quantile the limit at 0-based position floor(q * (n - 1)) in ascending
    order is chosen.  Limits are first counted per (group, limit value), so a hot
    group is pre-aggregated map-side and the ordering window only sees the few
    distinct limit values of each group.
    """
    group = list(group)
    limits = obs.filter(F.col(limit).isNotNull())
    if quantile is None:
        return limits.groupBy(*group).agg(F.max(limit).alias("common_limit"),
                                          F.count(limit).alias("n_limits"))
    counts = limits.groupBy(*group, F.col(limit).alias("lim")).agg(F.count("*").alias("c"))
    w = Window.partitionBy(*group)
    ordered = w.orderBy("lim").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({
        "n_limits": F.sum("c").over(w),
        "upto": F.sum("c").over(ordered),
    })
    position = F.floor(F.lit(float(quantile)) * (F.col("n_limits") - 1).cast("double"))
    return (ranked
            .filter((F.col("upto") - F.col("c") <= position) & (position < F.col("upto")))
            .select(*group, F.col("lim").alias("common_limit"), F.col("n_limits").cast("long")))


def with_common_limit(obs: DataFrame, limits: DataFrame, group=GROUP) -> DataFrame:
    """Attach the group's common limit (NULL when the group has none).

    The limits are written first: the planner then knows how small they are, and
    broadcasts them instead of shuffling every row.
    """
    limits = store(obs.sparkSession, limits.select(*group, "common_limit"), "common_limits")
    return obs.join(limits, list(group), "left")


def cull_high_limits(obs: DataFrame, limits: DataFrame, group=GROUP,
                     limit: str = "detection_limit") -> DataFrame:
    """Drop rows whose own limit exceeds the common limit, detections included."""
    joined = with_common_limit(obs, limits, group)
    above = F.coalesce(F.col(limit) > F.col("common_limit"), F.lit(False))
    return joined.filter(~above)


def recensor(obs: DataFrame, result: str = "result", fill_nondetects: bool = False) -> DataFrame:
    """Raise results below the common limit to it and flag them censored.

    Expects a ``common_limit`` column.  A missing result stays missing and
    unflagged unless ``fill_nondetects`` substitutes the common limit.
    """
    r, lim = F.col(result), F.col("common_limit")
    value = (F.when(r.isNull(), F.lit(None).cast("double"))
             .when(lim.isNull(), r)
             .otherwise(F.greatest(r, lim)))
    flag = F.when(r.isNull() | lim.isNull(), F.lit(False)).otherwise(lim >= r)
    if fill_nondetects:
        value = F.when(r.isNull() & lim.isNotNull(), lim).otherwise(value)
        flag = F.when(r.isNull() & lim.isNotNull(), F.lit(True)).otherwise(flag)
    return obs.withColumns({"value": value, "flag": flag})


def drop_sparse_analytes(encoded: DataFrame, group=("site_id", "characteristic", "fraction"),
                         count: int = 50, censorship: float = 0.5) -> DataFrame:
    """Analytes with more than ``count`` values and a censored share below ``censorship``."""
    has_value = F.col("value").isNotNull()
    return (encoded.groupBy(*group)
            .agg(F.count("value").alias("n"),
                 F.avg(F.when(has_value, (F.col("remark") == "<").cast("double"))).alias("censored_share"))
            .filter((F.col("n") > count) & (F.col("censored_share") < censorship)))
