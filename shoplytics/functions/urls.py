"""URL helpers for host discovery and crawl tasks."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Authority of a URL: after an optional scheme and a leading '//', up to '/', '?', '#' or the end.
AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"

PRODUCT_PATH = "/catalog/product/view/id/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_authority(url) -> Column:
    """The network location of a URL with case, port and user info kept; null when there is none
    or it is empty. Works on any text, where a URL parser would reject illegal characters."""
    u = _col(url)
    found = F.regexp_extract(u, AUTHORITY_PATTERN, 1)
    return F.when(u.rlike(AUTHORITY_PATTERN) & (found != ""), found)


def storefront_pattern(brand: str) -> str:
    """Anchored, case-insensitive allow-list pattern: optional 'www.', the brand, then one or two
    labels of two or more ASCII letters."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in brand)
    return rf"(?i)^(www\.)?{escaped}(\.[a-z]{{2,}}){{1,2}}$"


def product_url(domain, product_id) -> Column:
    """``https://<host>/catalog/product/view/id/<id>``."""
    return F.concat(F.lit("https://"), _col(domain), F.lit(PRODUCT_PATH), _col(product_id))


def result_file_name(domain, product_id) -> Column:
    """``<host>_<id>.json``, the name of a task's result file."""
    return F.concat(_col(domain), F.lit("_"), _col(product_id), F.lit(".json"))
