"""Column-level helpers: each returns a Spark ``Column`` built from built-in functions."""

from ledgerlens.functions.text import blank_to_null, lower_text, strip_ws, title_case_letter_runs
from ledgerlens.functions.parse import (
    epoch_micros,
    kv_field,
    lenient_decimal,
    lenient_double,
    lenient_int,
    ntz_literal,
    strict_number_double,
)

__all__ = [
    "blank_to_null",
    "epoch_micros",
    "kv_field",
    "lenient_decimal",
    "lenient_double",
    "lenient_int",
    "lower_text",
    "ntz_literal",
    "strict_number_double",
    "strip_ws",
    "title_case_letter_runs",
]
