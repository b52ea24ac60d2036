"""Who is behind the events: customers across their identifiers, and copies of the events that hide them."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, functions as F

from shoplytics.functions.text import safe_long, utrim
from shoplytics.operators.components import connected_components

PERSONAL_COLUMNS = ("ip", "device_id", "user_id_db", "email_address", "order_id")
URL_COLUMNS = ("current_url", "referrer_url")


def customer_identities(events: DataFrame) -> DataFrame:
    """Every device, user id and email address of the events with the customer it belongs to.

    Identifiers on one event belong to one customer, and so do all that a chain of events links. ``customer_id`` is
    the customer's smallest ``<id_type>:<id_value>``. Events are reduced to their distinct sets of identifiers first.
    """
    user = safe_long("user_id_db")
    identifiers = F.array(
        F.concat(F.lit("device:"), F.nullif(F.col("device_id"), F.lit(""))),
        F.concat(F.lit("email:"), F.nullif(utrim("email_address"), F.lit(""))),
        F.concat(F.lit("user:"), F.when(user != -1, user.cast("string"))),
    )
    together = events.select(F.array_compact(identifiers).alias("ids")).where(F.size("ids") > 0).distinct()
    links = together.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 2)).alias("b"))
    groups = connected_components(links)
    return (
        together.select(F.explode("ids").alias("node")).distinct().join(groups, "node", "left")
        .select(
            F.substring_index("node", ":", 1).alias("id_type"),
            F.expr("substring(node, locate(':', node) + 1)").alias("id_value"),
            F.coalesce("component", "node").alias("customer_id"),
        )
    )


def keyed_token(text: str | Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text in hex digits, computed without Python workers; null for null."""
    block = key.ljust(64, b"\0") if len(key) <= 64 else hashlib.sha256(key).digest().ljust(64, b"\0")
    pad = lambda mask: F.lit(bytearray(b ^ mask for b in block))
    value = (F.col(text) if isinstance(text, str) else text).cast("binary")
    return F.sha2(F.concat(pad(0x5C), F.unhex(F.sha2(F.concat(pad(0x36), value), 256))), 256)


def without_personal_parts(url: str) -> Column:
    """A URL without its query, fragment and user name."""
    bare = F.regexp_replace(url, r"(?s)[?#].*", "")
    return F.regexp_replace(bare, r"^((?:[A-Za-z][A-Za-z0-9+.-]*:)?//)[^/]*@", "$1")


def pseudonymize_events(events: DataFrame, secret: str) -> DataFrame:
    """The events with tokens in place of personal identifiers, and URLs without queries and user names.

    Equal texts of a column get equal tokens as long as ``secret`` stays the same; null and ``''`` stay. Each column
    has a key of its own, so tokens of different columns can't be matched. These keys are part of Spark's plan: keep
    the event logs of the run as safe as the secret.
    """
    column_key = lambda name: hmac.new(secret.encode(), name.encode(), hashlib.sha256).digest()
    tokens = {c: F.when(F.col(c) == "", "").otherwise(keyed_token(c, column_key(c))) for c in PERSONAL_COLUMNS}
    return events.withColumns(tokens | {c: without_personal_parts(c) for c in URL_COLUMNS})
