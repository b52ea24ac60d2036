"""Column expressions used across the operators (all JVM-side unless stated)."""

from shoplytics.functions.text import (
    utrim,
    blank_to_unknown,
    safe_long,
    safe_int_text,
    plain_number,
    localized_number,
)
from shoplytics.functions.keys import surrogate_key
from shoplytics.functions.dates import utc_day, date_key, iso_utc
from shoplytics.functions.urls import url_authority, product_url, result_file_name

__all__ = [
    "utrim",
    "blank_to_unknown",
    "safe_long",
    "safe_int_text",
    "plain_number",
    "localized_number",
    "surrogate_key",
    "utc_day",
    "date_key",
    "iso_utc",
    "url_authority",
    "product_url",
    "result_file_name",
]
