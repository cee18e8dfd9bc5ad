"""Screening, relabelling and recoding of raw portal and USGS results."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wqflow.functions.values import five_digit_code, parse_number

C, FR, U = "characteristic_name", "result_sample_fraction_text", "result_measure_unit_code"

RETIRED_NO23_PREFIX = "Inorganic nitrogen (nitrate and nitrite) ***retired***"
NO23 = "Inorganic nitrogen (nitrate and nitrite)"


@dataclass(frozen=True)
class Rule:
    """One relabelling rule: where the characteristic is one of ``names`` (and the
    fraction equals ``fraction_is`` when given), set the listed columns."""
    names: tuple = ()
    fraction_is: str | None = None
    sets: dict = field(default_factory=dict)
    when_unit_lower_in: tuple = ()
    name_prefix: str | None = None

    def condition(self):
        cond = F.lit(True)
        if self.names or self.name_prefix:
            by_name = F.col(C).isin(*self.names) if self.names else F.lit(False)
            if self.name_prefix:
                by_name = by_name | F.col(C).startswith(self.name_prefix)
            cond = cond & by_name
        if self.fraction_is is not None:
            cond = cond & (F.col(FR) == self.fraction_is)
        if self.when_unit_lower_in:
            cond = cond & F.lower(F.col(U)).isin(*self.when_unit_lower_in)
        return F.coalesce(cond, F.lit(False))


# The portal relabelling rules, in the order they apply; later rules see earlier results.
# Values are the portal's characteristic, fraction and unit vocabulary.
WQP_RULES = (
    Rule(names=("Nitrate + Nitrite",), name_prefix=RETIRED_NO23_PREFIX, sets={C: NO23}),
    Rule(names=("Total dissolved solids",), sets={FR: "Dissolved"}),
    Rule(names=("Alkalinity, total",), fraction_is="", sets={FR: "Total"}),
    Rule(names=("Hardness, Ca, Mg",), sets={FR: ""}),
    Rule(names=("Turbidity",), fraction_is="", sets={FR: "Total"}),
    Rule(names=("Volatile suspended solids", "Total suspended solids"), fraction_is="",
         sets={FR: "Non-filterable"}),
    Rule(names=("pH",), sets={FR: "Total"}),
    Rule(names=("Dissolved oxygen (DO)",), sets={C: "Oxygen", FR: "Dissolved"}),
    Rule(when_unit_lower_in=("mg/l", "ug/l"), sets={U: "__lower_unit__"}),
    Rule(names=("Kjeldahl nitrogen", "Nitrate", "Nitrite", "Ammonia", NO23), sets={U: "mg/l as N"}),
    Rule(names=("Phosphorus", "Hydrolyzable phosphorus", "Organic Phosphorus"), sets={U: "mg/l as P"}),
    Rule(names=("pH",), sets={U: "std units"}),
    Rule(names=("Hardness, Ca, Mg",), sets={U: "mg/l CaCO3"}),
    Rule(names=("Specific conductance",), sets={FR: "Total", U: "uS/cm @25C"}),
    Rule(names=("Ammonia-nitrogen",), sets={C: "Ammonia and ammonium", U: "mg/l as N"}),
)


def clean_wqp(results: DataFrame, rules=WQP_RULES) -> DataFrame:
    """Apply the ordered relabelling rules to portal results.

    Sediment rows are deleted, NULL fraction and unit become '', and each rule
    rewrites characteristic, fraction or unit where it matches.  Values are not
    touched.  The rules compile to chained projections that Catalyst collapses
    into a single pass; applying them twice gives the same table.
    """
    out = (results
           .filter(~F.col("activity_media_name").eqNullSafe("Sediment"))
           .withColumns({FR: F.coalesce(F.col(FR), F.lit("")), U: F.coalesce(F.col(U), F.lit(""))}))
    for rule in rules:
        cond = rule.condition()
        updates = {}
        for target, value in rule.sets.items():
            new = F.lower(F.col(U)) if value == "__lower_unit__" else F.lit(value)
            updates[target] = F.when(cond, new).otherwise(F.col(target))
        out = out.withColumns(updates)
    return out


def screen_wqp(results: DataFrame) -> DataFrame:
    """Keep water samples: media exactly 'Water', not a field measurement, value text not 'ND'.

    A missing activity type or value text is kept (only the listed values are screened out).
    """
    return results.filter(
        (F.col("activity_media_name") == "Water")
        & ~F.coalesce(F.col("activity_type_code") == "Field Msr/Obs", F.lit(False))
        & ~F.coalesce(F.trim(F.col("result_measure_value")) == "ND", F.lit(False))
    )


def value_text_is_numeric_or_empty(text="result_measure_value"):
    """True when the value text is NULL, blank or a decimal number."""
    t = F.col(text)
    return t.isNull() | (F.trim(t) == "") | parse_number(t).isNotNull()


# USGS parameter codes kept when samples are read.
NWIS_CODES = (665, 666, 667, 530, 535, 625, 610, 600, 630, 631, 400, 915, 99220, 91051, 91052,
              945, 946, 80154, 1045, 1046)


def screen_nwis(samples: DataFrame, codes=NWIS_CODES) -> DataFrame:
    """Keep surface-water samples ('WS') of the listed codes with a sample date."""
    return samples.filter((F.col("medium_cd") == "WS") & F.col("sample_dt").isNotNull()
                          & F.col("parm_cd").isin(*codes))


# Equivalent USGS codes merged into one, and codes deleted as unused.
RECODES = {631: 630, 70301: 70302, 902: 903, 403: 400, 90410: 410, 940: 99220, 945: 946}
DELETED_CODES = (94, 435, 90095, 31625, 39370, 39365, 39360, 560, 939)


def recode_column(code, recodes=RECODES):
    """The recoded integer parameter code."""
    c = F.col(code) if isinstance(code, str) else code
    out = c
    for old, new in recodes.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out


def recode_parameters(samples: DataFrame, code_col: str = "parm_cd", recodes=RECODES,
                      deleted=DELETED_CODES, as_text: bool = True) -> DataFrame:
    """Merge equivalent codes and drop deleted ones; NULL codes are kept.  Idempotent."""
    c = F.col(code_col)
    kept = samples.filter(c.isNull() | ~c.isin(*deleted))
    recoded = recode_column(code_col, recodes)
    return kept.withColumn(code_col, five_digit_code(recoded) if as_text else recoded)
