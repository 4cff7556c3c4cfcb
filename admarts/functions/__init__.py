"""Column expressions: normalizers, value maps, time parsing, completeness."""

from admarts.functions.columns import (
    canonical_hardware,
    completeness_score,
    is_filled,
    normalize_category,
    normalize_site,
    parse_date_text,
    parse_time,
    plain_trim,
    user_key,
)

__all__ = [
    "canonical_hardware",
    "completeness_score",
    "is_filled",
    "normalize_category",
    "normalize_site",
    "parse_date_text",
    "parse_time",
    "plain_trim",
    "user_key",
]
