"""Column-level building blocks: parsing, censoring arithmetic, dates, names and statistics."""

from wqflow.functions.values import (
    five_digit_code, parse_number, sign_int, water_year, erfc, nulls_last,
)
from wqflow.functions.names import analysis_name, column_name, report_label
