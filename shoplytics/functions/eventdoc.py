"""Event documents of the JSON-lines dump as typed rows of the event table."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F, types as T

from shoplytics.functions.jsondoc import parse, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT_COLUMNS = (
    "_id", "local_time", "collection", "ip", "user_agent", "resolution", "device_id", "api_version", "store_id",
    "user_id_db", "email_address", "current_url", "referrer_url", "product_id", "viewing_product_id", "order_id", "key_search",
)
OPTION_COLUMNS = ("option_label", "option_id", "value_label", "value_id")
CART_TEXT_COLUMNS = ("amount", "price", "currency")

_text = lambda names: [T.StructField(name, T.StringType()) for name in names]
OPTIONS = T.ArrayType(T.StructType(_text(OPTION_COLUMNS)))
CART = T.ArrayType(T.StructType(
    [T.StructField("product_id", T.LongType()), *_text(CART_TEXT_COLUMNS), T.StructField("option", OPTIONS)]
))
_INTEGER = re.compile("[+-]?[0-9]+")
#: Seconds since 1970 at which the year 1 begins and the year 9999 ends.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _whole(text: str | None, least: int, most: int) -> int | None:
    """The whole number that a text of digits stands for, null outside the bounds. Longer digits than any bound has
    aren't converted."""
    if text is None or not _INTEGER.fullmatch(text):
        return None
    digits = text.lstrip("+-").lstrip("0")
    if len(digits) > 19:
        return None
    number = int(digits or "0") * (-1 if text[0] == "-" else 1)
    return number if least <= number <= most else None


def _objects(value: str | None) -> list[dict[str, str]] | None:
    """The objects of a list; none for an empty string, which stands for an empty list; null for other values."""
    if value == '""':
        return []
    if value is None or value[0] != "[":
        return None
    return [parse(item) for item in parse(value) if item[0] == "{"]


def _texts(members: dict[str, str], names: tuple[str, ...]) -> dict[str, str | None]:
    return {name: text_of(members.get(f'"{name}"')) for name in names}


def _options(value: str | None) -> list[dict] | None:
    found = _objects(value)
    return None if found is None else [_texts(item, OPTION_COLUMNS) for item in found]


def _cart(value: str | None) -> list[dict] | None:
    found = _objects(value)
    return None if found is None else [
        {"product_id": _whole(text_of(item.get('"product_id"')), -(1 << 63), (1 << 63) - 1)}
        | _texts(item, CART_TEXT_COLUMNS) | {"option": _options(item.get('"option"'))}
        for item in found
    ]


_EVENT = [
    T.StructField("good", T.BooleanType()), T.StructField("seconds", T.LongType()), *_text(TEXT_COLUMNS),
    T.StructField("cart_products", CART), T.StructField("option", OPTIONS),
]


@F.pandas_udf(T.StructType(_EVENT))
def event_fields(lines: pd.Series) -> pd.DataFrame:
    """The columns of the event table, each from the top-level field of exactly that name, with the event's time in
    ``seconds`` since 1970. ``good`` is false for a line that isn't exactly one JSON object.

    A value of another type than its column's becomes text in a text column, else null."""
    rows = []
    for line in lines:
        members = parse(line)
        good = isinstance(members, dict)
        members = members if good else {}
        seconds = members.get('"time_stamp"')
        rows.append({
            "good": good, "seconds": _whole(seconds, FIRST_SECOND, LAST_SECOND),
            **_texts(members, TEXT_COLUMNS),
            "cart_products": _cart(members.get('"cart_products"')), "option": _options(members.get('"option"')),
        })
    return pd.DataFrame(rows, columns=[f.name for f in _EVENT])
