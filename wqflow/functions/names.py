"""Analysis names and report labels built from characteristic and fraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def analysis_name(characteristic, fraction) -> Column:
    """'<fraction> <characteristic>', or the characteristic alone when the fraction is empty."""
    c = F.col(characteristic) if isinstance(characteristic, str) else characteristic
    f = F.col(fraction) if isinstance(fraction, str) else fraction
    empty = f.isNull() | (F.trim(f) == "")
    return F.when(empty, c).otherwise(F.concat(f, F.lit(" "), c))


def column_name(name) -> Column:
    """An analysis name usable as a column name: parentheses become angle brackets."""
    n = F.col(name) if isinstance(name, str) else name
    return F.translate(n, "()", "<>")


# Report label overrides, applied after the first word's follower is lower-cased.
LABEL_OVERRIDES = {
    "Dissolved total dissolved solids": "Total dissolved solids",
    "Total kjeldahl nitrogen": "Total Kjeldahl nitrogen",
    "Total alkalinity, total": "Total alkalinity",
    "Temperature, water": "Water temperature",
    "Hardness, ca, Mg": "Hardness, Ca, Mg",
    "Total pH": "pH",
    "Non-filterable total suspended solids": "Total suspended solids",
    "Non-filterable volatile suspended solids": "Volatile suspended solids",
}


def report_label(name) -> Column:
    """Lower-case the first letter after the first blank, then apply the label overrides."""
    n = F.col(name) if isinstance(name, str) else name
    pos = F.instr(n, " ")
    lowered = F.when(
        (pos > 0) & (F.length(n) > pos),
        F.concat(F.substr(n, F.lit(1), pos), F.lower(F.substr(n, pos + 1, F.lit(1))),
                 F.substr(n, pos + 2)),
    ).otherwise(n)
    out = lowered
    for old, new in LABEL_OVERRIDES.items():
        out = F.when(lowered == old, F.lit(new)).otherwise(out)
    return out
