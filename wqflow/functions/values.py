"""Scalar column expressions shared by the jobs.  All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent; nothing else is a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# cfs x mg/L -> kg/day: 28.3168 L per ft3, 1e-6 kg per mg, 86400 s per day.
KG_PER_DAY_PER_CFS_MG_L = 2.44657152
# Exact report-unit definitions.
KG_PER_LB = 0.45359237
M3_PER_FT3 = 0.028316846592
ACRES_PER_SQ_MI = 640.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """Trimmed text read as a double; any text that is not a plain decimal number gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def five_digit_code(code) -> Column:
    """An integer parameter code as five characters with leading zeros (NULL stays NULL)."""
    c = _col(code)
    return F.when(c.isNotNull(), F.format_string("%05d", c.cast("int")))


def sign_int(x) -> Column:
    """Sign of a number as -1, 0 or 1; NULL stays NULL."""
    return F.signum(_col(x)).cast("int")


def water_year(date) -> Column:
    """Water year: the calendar year, plus one from October on."""
    d = _col(date)
    return (F.year(d) + F.when(F.month(d) >= 10, 1).otherwise(0)).cast("int")


def erfc(x) -> Column:
    """Complementary error function for x >= 0 (Abramowitz and Stegun 7.1.26, error < 1.5e-7)."""
    x = _col(x)
    u = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = u * (F.lit(0.254829592) + u * (F.lit(-0.284496736) + u * (
        F.lit(1.421413741) + u * (F.lit(-1.453152027) + u * F.lit(1.061405429)))))
    return poly * F.exp(-(x * x))


def nulls_last(*cols) -> Column:
    """An ordering struct that sorts ascending with NULLs after every value, column by column."""
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
