"""Column expressions and parameter handling."""

from ledgerlens.functions.columns import (
    CLASS_COLUMNS,
    class_amount,
    class_sums,
    cutoff_from_text,
    money,
    net_of,
    result_label,
    scope_company,
    section_of,
    utc_date,
)
from ledgerlens.functions.params import normalize_company, parse_as_of

__all__ = [
    "CLASS_COLUMNS",
    "class_amount",
    "class_sums",
    "cutoff_from_text",
    "money",
    "net_of",
    "normalize_company",
    "parse_as_of",
    "result_label",
    "scope_company",
    "section_of",
    "utc_date",
]
