"""Summaries of the external load-and-trend model's output: estimates, components and replicates.

Estimates and components are keyed by gage, parameter code and trend period
(yr_start, yr_end); components add the bootstrap replicate ``iboot`` (0 is the
point estimate).  Per-group work is bounded by the replicate count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wqflow.functions.values import sign_int
from wqflow.sources.tables import gage_areas

KEY = ("site_no", "parameter_cd", "yr_start", "yr_end")
COMPONENTS = ("WT", "CQTC", "QTC")


def _cols(f_or_c: str) -> dict:
    if f_or_c not in ("f", "c"):
        raise ValueError("f_or_c must be 'f' or 'c'")
    return {"est": f"est{f_or_c}", "p": f"pval{f_or_c}", "up": f"like{f_or_c}up", "down": f"like{f_or_c}down"}


def classify_nhst_trends(est: DataFrame, f_or_c: str = "f", alpha: float = 0.1,
                         alpha2: float | None = 0.3) -> DataFrame:
    """Tier 1 when p < alpha, tier 2 when alpha < p <= alpha2; direction is the estimate's sign."""
    c = _cols(f_or_c)
    p = F.col(c["p"])
    tier = F.when(p < alpha, 1)
    if alpha2 is not None:
        tier = tier.when((p > alpha) & (p <= alpha2), 2)
    tier = F.coalesce(tier.otherwise(0), F.lit(0))
    direction = F.when(tier > 0, F.coalesce(sign_int(c["est"]), F.lit(0))).otherwise(0)
    return est.select(*KEY, tier.cast("int").alias("tier"), direction.cast("int").alias("direction"))


def _likelihood_tier(x, alpha, alpha2):
    t = F.when(x > alpha, 1)
    if alpha2 is not None:
        t = t.when((x >= alpha2) & (x < alpha), 2)
    return F.coalesce(t.otherwise(0), F.lit(0)).cast("int")


def classify_likelihood_trends(est: DataFrame, f_or_c: str = "f", alpha: float = 0.85,
                               alpha2: float | None = 0.7) -> DataFrame:
    """Likely-up and likely-down tiers: 1 when the likelihood > alpha, 2 when alpha2 <= it < alpha."""
    c = _cols(f_or_c)
    return est.select(*KEY, _likelihood_tier(F.col(c["up"]), alpha, alpha2).alias("up_tier"),
                      _likelihood_tier(F.col(c["down"]), alpha, alpha2).alias("down_tier"))


def max_model_trend(est: DataFrame, column: str = "c", alpha: float = 0.1, test: str = "nhst",
                    omit=()) -> DataFrame:
    """Largest absolute estimate per parameter among significant (nhst) or likely (lbt) trends."""
    c = _cols(column)
    rows = est.filter(~F.col("site_no").isin(*omit)) if omit else est
    if test == "nhst":
        rows = rows.filter(F.col(c["p"]) <= alpha)
    elif test == "lbt":
        rows = rows.filter((F.col(c["up"]) > alpha) | (F.col(c["down"]) > alpha))
    else:
        raise ValueError("test must be 'nhst' or 'lbt'")
    return rows.groupBy("parameter_cd").agg(F.max(F.abs(c["est"])).alias("max_abs"))


YIELD_COLUMNS = ("estf", "lowf", "upf", "lowf50", "upf50", "lowf95", "upf95")


def yield_trends(est: DataFrame, sites: DataFrame, mass_factor: float = 1e7) -> DataFrame:
    """Flux trends and interval bounds divided by the gage's drainage area (times ``mass_factor``).

    The default factor of 1e7 reproduces the established reports; 1e6 converts
    Gg to kg exactly.
    """
    area = sites.filter(F.col("usgs_gage").isNotNull()).select(
        F.col("usgs_gage").alias("__g"), F.col("drain_area_sq_mi").alias("__area"))
    joined = est.join(area, F.col("site_no") == F.col("__g"), "inner")
    factor = F.try_divide(F.lit(mass_factor), F.col("__area"))
    factor = F.when(F.col("__area") != 0, factor)
    return joined.select(*KEY, *[(F.col(c) * factor).alias(c) for c in YIELD_COLUMNS], "likefup", "likefdown")


def max_yield_trend(yields: DataFrame, alpha: float = 0.1, omit=()) -> DataFrame:
    """Per parameter and period, the larger of the largest likely-up and likely-down yield trends."""
    rows = yields.filter(~F.col("site_no").isin(*omit)) if omit else yields
    up_ok, down_ok = F.col("likefup") > alpha, F.col("likefdown") > alpha
    rows = rows.filter(up_ok | down_ok)
    agg = rows.groupBy("parameter_cd", "yr_start", "yr_end").agg(
        F.max(F.when(up_ok, F.col("estf"))).alias("__up"),
        F.abs(F.min(F.when(down_ok, F.col("estf")))).alias("__down"))
    return agg.select("parameter_cd", "yr_start", "yr_end", F.greatest("__up", "__down").alias("max_yield"))


def normalise_trends(est: DataFrame, f_or_c: str = "f", alpha: float = 0.1) -> DataFrame:
    """Each estimate divided by its parameter-period's largest significant magnitude (0 if none)."""
    c = _cols(f_or_c)
    m = (est.filter(F.col(c["p"]) <= alpha).groupBy("parameter_cd", "yr_start", "yr_end")
         .agg(F.max(F.abs(c["est"])).alias("__m")))
    joined = est.join(m, ["parameter_cd", "yr_start", "yr_end"], "left")
    e = F.col(c["est"])
    scaled = (F.when(e.isNull(), F.lit(None).cast("double"))
              .when(F.col("__m").isNull() | (F.col("__m") == 0), F.lit(0.0))
              .otherwise(e / F.col("__m")))
    return joined.select(*KEY, scaled.alias("scaled"))


def distinct_components(comp: DataFrame) -> DataFrame:
    """Component rows with exact repeats counted once."""
    return comp.distinct()


def trend_types(est: DataFrame, comp: DataFrame) -> DataFrame:
    """Sites per parameter, period, model trend class and sign of the total flux trend."""
    point = distinct_components(comp).filter(F.col("iboot") == 0).select(*KEY, "f_tc")
    joined = est.select(*KEY, "gfn_class").join(point, list(KEY), "inner")
    return (joined.groupBy("parameter_cd", "yr_start", "yr_end", "gfn_class", sign_int("f_tc").alias("sign"))
            .agg(F.countDistinct("site_no").alias("n_sites")))


def member_gages(network: DataFrame) -> DataFrame:
    """Distinct gages of the network."""
    return network.select(F.col("gage_id").alias("site_no")).distinct()


def select_components(comp: DataFrame, network: DataFrame | None = None, yr_start: int = 1978,
                      conc: bool = False, boot: bool = True, major_only: bool = True,
                      site: str | None = None, dropna: bool = True) -> DataFrame:
    """Flux or concentration components as wt, cqtc, qtc for one period start."""
    p = "c" if conc else "f"
    rows = distinct_components(comp).filter(F.col("yr_start") == yr_start)
    rows = rows.filter(F.col("iboot") >= 1) if boot else rows.filter(F.col("iboot") == 0)
    if site is not None:
        rows = rows.filter(F.col("site_no") == site)
    if major_only and network is not None:
        rows = rows.join(member_gages(network), "site_no", "left_semi")
    out = rows.select(*KEY, "iboot", F.col(f"{p}_tc").alias("wt"), F.col(f"{p}_cqtc").alias("cqtc"),
                      F.col(f"{p}_qtc").alias("qtc"))
    return out.filter(F.col("wt").isNotNull()) if dropna else out


def create_component_views(selected: DataFrame) -> list[str]:
    """Register one temporary view ``gfn_<code>`` per parameter with site_no, wt_, mt_, qt_<code>.

    Only the distinct parameter codes (a handful) are collected to name the views.
    """
    codes = sorted(r[0] for r in selected.select("parameter_cd").distinct().collect())
    names = []
    for code in codes:
        view = (selected.filter(F.col("parameter_cd") == code)
                .select("site_no", F.col("wt").alias(f"wt_{code}"), F.col("cqtc").alias(f"mt_{code}"),
                        F.col("qtc").alias(f"qt_{code}")))
        view.createOrReplaceTempView(f"gfn_{code}")
        names.append(f"gfn_{code}")
    return names


def melt_components(comp: DataFrame, conc: bool = False) -> DataFrame:
    """Three component columns as (class, trend) rows, keeping missing values."""
    p = "c" if conc else "f"
    rows = distinct_components(comp).select(*KEY, "iboot", F.col(f"{p}_tc").alias("WT"),
                                            F.col(f"{p}_cqtc").alias("CQTC"), F.col(f"{p}_qtc").alias("QTC"))
    return rows.unpivot([*KEY, "iboot"], list(COMPONENTS), "class", "trend")


def renumber_replicates(comp: DataFrame) -> DataFrame:
    """Surviving replicates numbered 1..n per gage, parameter and period, in iboot order."""
    reps = distinct_components(comp).filter(F.col("iboot") >= 1).select(*KEY, "iboot").distinct()
    w = Window.partitionBy(*KEY)
    return reps.withColumns({"rep": F.row_number().over(w.orderBy("iboot")).cast("int"),
                             "n_reps": F.count("*").over(w).cast("int")})


PERCENTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def percentiles(df: DataFrame, keys, value: str = "value") -> DataFrame:
    """Exact 5/25/50/75/95th percentiles (linear interpolation) and the count of non-missing values."""
    agg = (df.filter(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.percentile(value, list(PERCENTILES)).alias("__q"), F.count(value).alias("n")))
    names = ("p05", "p25", "p50", "p75", "p95")
    return agg.select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)], "n")


def component_rows(comp: DataFrame, conc: bool = False) -> DataFrame:
    """Replicate rows (iboot >= 1, exact repeats once) as (component, value)."""
    p = "c" if conc else "f"
    rows = distinct_components(comp).filter(F.col("iboot") >= 1)
    return (rows.select(*KEY, "iboot", F.col(f"{p}_tc").alias("WT"), F.col(f"{p}_cqtc").alias("CQTC"),
                        F.col(f"{p}_qtc").alias("QTC"))
            .unpivot([*KEY, "iboot"], list(COMPONENTS), "component", "value"))


def bootstrap_intervals(comp: DataFrame) -> DataFrame:
    """Replicate percentiles per gage, parameter, period and flux component."""
    return percentiles(component_rows(comp), [*KEY, "component"])


def baseline_flux(est: DataFrame, network: DataFrame, sites: DataFrame, yr_start: int = 1978,
                  major_only: bool = True) -> DataFrame:
    """Baseline flux per gage and parameter with its area, plus per-parameter totals ('Total')."""
    rows = est.filter(F.col("yr_start") == yr_start).select("site_no", "parameter_cd", "baseflux").distinct()
    if major_only:
        rows = rows.join(member_gages(network), "site_no", "left_semi")
    areas = gage_areas(sites).select(F.col("gage_id").alias("site_no"), "area_sq_mi")
    rows = rows.join(areas, "site_no", "left")
    totals = rows.groupBy("parameter_cd").agg(F.sum("baseflux").alias("baseflux"),
                                              F.sum("area_sq_mi").alias("area_sq_mi"))
    return rows.unionByName(totals.withColumn("site_no", F.lit("Total")))


def network_components(comp: DataFrame, network: DataFrame, yr_start) -> DataFrame:
    """Distinct component rows of network gages for one period start (or several)."""
    starts = [yr_start] if isinstance(yr_start, int) else list(yr_start)
    return (distinct_components(comp).filter(F.col("yr_start").isin(*starts))
            .join(member_gages(network), "site_no", "left_semi"))


def percent_of_baseflux(comp: DataFrame, est: DataFrame, network: DataFrame, yr_start: int = 1978,
                        total_label: str = "Total") -> DataFrame:
    """Each flux component as a percentage of the baseline flux, per replicate, with network totals."""
    rows = network_components(comp, network, yr_start)
    base = est.select(*KEY, "baseflux").distinct()
    long = (rows.join(base, list(KEY), "left")
            .select("site_no", "parameter_cd", "iboot", "baseflux",
                    F.col("f_tc").alias("WT"), F.col("f_cqtc").alias("CQTC"), F.col("f_qtc").alias("QTC"))
            .unpivot(["site_no", "parameter_cd", "iboot", "baseflux"], list(COMPONENTS), "component", "value"))
    b = F.col("baseflux")
    gages = long.select("site_no", "parameter_cd", "iboot", "component",
                        F.when(b.isNotNull() & (b != 0), F.col("value") * 100.0 / b).alias("percent"))
    both = F.col("value").isNotNull() & b.isNotNull()
    totals = (long.groupBy("parameter_cd", "iboot", "component")
              .agg(F.sum(F.when(both, F.col("value"))).alias("__v"), F.sum(F.when(both, b)).alias("__b"))
              .select(F.lit(total_label).alias("site_no"), "parameter_cd", "iboot", "component",
                      F.when(F.col("__b") != 0, F.col("__v") * 100.0 / F.col("__b")).alias("percent")))
    return gages.unionByName(totals)


# 1 square mile in square kilometres, as used for yields in kg per km2 per year.
SQ_KM_PER_SQ_MI = 258.999


def component_totals(comp: DataFrame, network: DataFrame, sites: DataFrame, yr_start: int = 1978,
                     kind: str = "flux", total_label: str = "1") -> DataFrame:
    """Network components per replicate number, with a network-total row per parameter and replicate.

    flux: sums; conc: unweighted means; yield: flux * 1e6 / (258.999 * area), the
    total using the summed area of the gages in it.
    """
    return totals_by_start(comp, network, sites, [yr_start], kind, total_label).drop("yr_start")


def totals_by_start(comp: DataFrame, network: DataFrame, sites: DataFrame, starts, kind: str = "flux",
                    total_label: str = "1") -> DataFrame:
    """``component_totals`` for several period starts in one pass, with a ``yr_start`` column."""
    p = "c" if kind == "conc" else "f"
    rows = network_components(comp, network, starts).filter(F.col("iboot") >= 1)
    # The replicate number is the rank of iboot among the series' distinct surviving replicates
    # (as in renumber_replicates); a window holds one series' replicates, bounded by the replicate count.
    rep = F.dense_rank().over(Window.partitionBy(*KEY).orderBy("iboot")).cast("int")
    rows = rows.withColumn("rep", rep).select(
        "yr_start", "site_no", "parameter_cd", "rep", F.col(f"{p}_tc").alias("wt"),
        F.col(f"{p}_cqtc").alias("cqtc"), F.col(f"{p}_qtc").alias("qtc"))
    comps = ("wt", "cqtc", "qtc")
    group = ["yr_start", "parameter_cd", "rep"]
    if kind == "yield":
        areas = gage_areas(sites).select(F.col("gage_id").alias("site_no"), "area_sq_mi")
        rows = rows.join(areas, "site_no", "left")
        totals = rows.groupBy(*group).agg(
            *[F.sum(c).alias(c) for c in comps], F.sum("area_sq_mi").alias("area_sq_mi"),
            F.countDistinct("site_no").alias("n_sites"))
        totals = totals.withColumn("site_no", F.lit(total_label))

        def to_yield(df):
            a = F.col("area_sq_mi") * SQ_KM_PER_SQ_MI
            return df.withColumns({c: F.when(a != 0, F.col(c) * 1e6 / a) for c in comps})
        gage_rows = to_yield(rows).withColumn("n_sites", F.lit(1).cast("long"))
        totals = to_yield(totals)
    else:
        agg = F.sum if kind == "flux" else F.avg
        totals = (rows.groupBy(*group)
                  .agg(*[agg(c).alias(c) for c in comps], F.countDistinct("site_no").alias("n_sites"))
                  .withColumn("site_no", F.lit(total_label)))
        gage_rows = rows.withColumn("n_sites", F.lit(1).cast("long"))
    cols = ["yr_start", "site_no", "parameter_cd", "rep", *comps, "n_sites"]
    return gage_rows.select(*cols).unionByName(totals.select(*cols))


# Nutrient families compared across trend periods.
FAMILIES = {"00600": "nitrogen", "00630": "nitrogen", "00625": "nitrogen",
            "00665": "phosphorus", "00666": "phosphorus", "00667": "phosphorus",
            "00530": "solids"}


def compare_components(comp: DataFrame, network: DataFrame, sites: DataFrame,
                       periods=(1978, 2008), families=None) -> DataFrame:
    """Replicate percentiles of flux components for two trend periods side by side, by family."""
    families = families or FAMILIES
    family = F.create_map(*[x for kv in families.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    tagged = totals_by_start(comp, network, sites, periods, "flux").withColumn(
        "period", F.col("yr_start").cast("string"))
    tagged = tagged.filter(F.col("parameter_cd").isin(*families)).withColumn("family", family[F.col("parameter_cd")])
    scale = F.when(F.col("family") == "solids", F.lit(1000.0)).otherwise(F.lit(1.0))
    long = (tagged.select("site_no", "family", "parameter_cd", "period", "rep",
                          *[(F.col(c) / scale).alias(n) for c, n in (("wt", "WT"), ("cqtc", "CQTC"), ("qtc", "QTC"))])
            .unpivot(["site_no", "family", "parameter_cd", "period", "rep"], list(COMPONENTS), "component", "value"))
    return percentiles(long, ["site_no", "family", "parameter_cd", "component", "period"]).drop("n")


CORRELATION_CODES = ("00600", "00630", "00625", "00610", "00665", "00666", "00667", "00530", "99220")


def component_correlation(comp: DataFrame, est: DataFrame, network: DataFrame, yr_start: int = 1978,
                          codes=CORRELATION_CODES) -> DataFrame:
    """Pearson correlation between parameters, across gages, of the mean CQTC percent of baseline flux."""
    pct = percent_of_baseflux(comp, est, network, yr_start)
    m = (pct.filter((F.col("site_no") != "Total") & (F.col("component") == "CQTC") & (F.col("iboot") >= 1)
                    & F.col("parameter_cd").isin(*codes))
         .groupBy("site_no", "parameter_cd").agg(F.avg("percent").alias("m"))
         .filter(F.col("m").isNotNull()))
    # One row per gage with a column per code; every code pair is then a pair of columns of one
    # aggregate (pairwise complete: a gage counts for a pair only where both means exist).
    codes = sorted(set(codes))
    wide = m.groupBy("site_no").pivot("parameter_cd", codes).agg(F.first("m"))
    stats = []
    for i, p1 in enumerate(codes):
        for p2 in codes[i + 1:]:
            x, y = F.col(f"`{p1}`"), F.col(f"`{p2}`")
            stats.append(F.struct(F.lit(p1).alias("p1"), F.lit(p2).alias("p2"), F.regr_sxy(y, x).alias("sxy"),
                                  F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
                                  F.count(F.when(x.isNotNull() & y.isNotNull(), 1)).alias("n_sites")))
    agg = wide.select(F.inline(F.array(*stats)))
    ok = (F.col("n_sites") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return agg.select("p1", "p2", F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
                      "n_sites")
