"""Scalar column functions: text fields, lenient parsing, dates and predicates.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation and run on the executors.
"""

from heatspell.functions.columns import (
    decimal_number,
    fixed_field,
    is_comment,
    is_usable_temperature,
    iso_date,
    iso_text,
    utc_date,
)

__all__ = [
    "decimal_number",
    "fixed_field",
    "is_comment",
    "is_usable_temperature",
    "iso_date",
    "iso_text",
    "utc_date",
]
