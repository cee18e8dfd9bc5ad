"""Jobs over the external trend model's estimates and bootstrap components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wqflow.operators import model_output as mo
from wqflow.sources import tables as T
from wqflow.sources.sinks import report


def _t(spark, data_dir, name):
    return T.read_table(spark, data_dir, name)


def classify_nhst_trends(spark: SparkSession, data_dir: str, f_or_c: str = "f", alpha: float = 0.1,
                         alpha2: float | None = 0.3) -> DataFrame:
    """Model trends by p-value tier and direction."""
    return mo.classify_nhst_trends(_t(spark, data_dir, "model_estimates"), f_or_c, alpha, alpha2)


def classify_likelihood_trends(spark: SparkSession, data_dir: str, f_or_c: str = "f", alpha: float = 0.85,
                               alpha2: float | None = 0.7) -> DataFrame:
    """Model trends as likely up or down by likelihood tier."""
    return mo.classify_likelihood_trends(_t(spark, data_dir, "model_estimates"), f_or_c, alpha, alpha2)


def max_model_trend(spark: SparkSession, data_dir: str, column: str = "c", alpha: float = 0.1, test: str = "nhst",
                    omit=()) -> DataFrame:
    """Largest absolute significant or likely model trend per parameter."""
    return mo.max_model_trend(_t(spark, data_dir, "model_estimates"), column, alpha, test, omit)


def yield_trends(spark: SparkSession, data_dir: str, mass_factor: float = 1e7) -> DataFrame:
    """Model flux trends as yield trends per unit drainage area."""
    return mo.yield_trends(_t(spark, data_dir, "model_estimates"), _t(spark, data_dir, "sites"), mass_factor)


def max_yield_trend(spark: SparkSession, data_dir: str, alpha: float = 0.1, omit=()) -> DataFrame:
    """Largest likely yield trend in either direction per parameter and period."""
    y = mo.yield_trends(_t(spark, data_dir, "model_estimates"), _t(spark, data_dir, "sites"))
    return mo.max_yield_trend(y, alpha, omit)


def normalise_trends(spark: SparkSession, data_dir: str, f_or_c: str = "f", alpha: float = 0.1) -> DataFrame:
    """Model trend estimates on one scale per parameter and period."""
    return mo.normalise_trends(_t(spark, data_dir, "model_estimates"), f_or_c, alpha)


def trend_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites per model trend class and direction of the total flux trend."""
    return mo.trend_types(_t(spark, data_dir, "model_estimates"), _t(spark, data_dir, "model_components"))


def baseline_flux(spark: SparkSession, data_dir: str, yr_start: int = 1978, major_only: bool = True) -> DataFrame:
    """Baseline flux per gage and parameter, with per-parameter totals and areas."""
    return mo.baseline_flux(_t(spark, data_dir, "model_estimates"), _t(spark, data_dir, "gage_network"),
                            _t(spark, data_dir, "sites"), yr_start, major_only)


def percent_of_baseflux(spark: SparkSession, data_dir: str, yr_start: int = 1978) -> DataFrame:
    """Flux components per replicate as a percentage of baseline flux, with network totals."""
    return mo.percent_of_baseflux(_t(spark, data_dir, "model_components"), _t(spark, data_dir, "model_estimates"),
                                  _t(spark, data_dir, "gage_network"), yr_start)


def component_totals(spark: SparkSession, data_dir: str, yr_start: int = 1978, kind: str = "flux") -> DataFrame:
    """Network components per replicate with a network-total row."""
    return mo.component_totals(_t(spark, data_dir, "model_components"), _t(spark, data_dir, "gage_network"),
                               _t(spark, data_dir, "sites"), yr_start, kind)


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate percentiles per gage, parameter, period and component."""
    return mo.bootstrap_intervals(_t(spark, data_dir, "model_components"))


def compare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate percentiles of flux components for the two trend periods, by nutrient family."""
    return mo.compare_components(_t(spark, data_dir, "model_components"), _t(spark, data_dir, "gage_network"),
                                 _t(spark, data_dir, "sites"))


def component_correlation(spark: SparkSession, data_dir: str, yr_start: int = 1978) -> DataFrame:
    """Correlation between parameters of the mean CQTC percent of baseline flux across gages."""
    return mo.component_correlation(_t(spark, data_dir, "model_components"), _t(spark, data_dir, "model_estimates"),
                                    _t(spark, data_dir, "gage_network"), yr_start)


def renumber_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving replicates numbered 1..n per gage, parameter and period."""
    return mo.renumber_replicates(_t(spark, data_dir, "model_components"))


def melt_components(spark: SparkSession, data_dir: str, conc: bool = False) -> DataFrame:
    """Component columns as (class, trend) rows."""
    return mo.melt_components(_t(spark, data_dir, "model_components"), conc)


def select_components(spark: SparkSession, data_dir: str, yr_start: int = 1978, conc: bool = False,
                      boot: bool = True, major_only: bool = True, site: str | None = None,
                      dropna: bool = True) -> DataFrame:
    """Selected components as wt, cqtc, qtc, and one temporary view per parameter."""
    sel = mo.select_components(_t(spark, data_dir, "model_components"), _t(spark, data_dir, "gage_network"),
                               yr_start, conc, boot, major_only, site, dropna)
    views = mo.create_component_views(sel)
    report("select_components", {"views": ",".join(views)})
    return sel
