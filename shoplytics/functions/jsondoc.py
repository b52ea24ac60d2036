"""Reading and editing JSON text without changing what it says.

The document dump has its own rule: a line is a good document when it holds exactly one JSON object (white space
around it allowed; with a repeated key the last value counts). Spark's JSON readers disagree with that rule, and
parsers in general shorten long numbers and give up on deep nesting. So a text is read here token by token, with the
open brackets on a stack: numbers keep their digits, and neither depth nor length is limited.

Canonical text, as these functions return it, has no repeated keys, no escapes that aren't needed, and one space after
each colon and comma.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F, types as T

# Ship these helpers to Python workers by value, so workers need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HALF_PAIR = re.compile("[\ud800-\udfff]")
_TOKEN = re.compile(
    r'[ \t\n\r]*+(?:("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+|true|false|null)|([\[{])|([\]}])|([:,]))"
)
_STRING, _SCALAR, _OPEN, _CLOSE, _SIGN = 1, 2, 3, 4, 5
# What may come next: a value, an array's first value, a key, an object's first key, a colon, or what follows a value.
_VALUE, _FIRST_VALUE, _KEY, _FIRST_KEY, _COLON, _AFTER = range(6)

# Keys under which an empty-string value stands for an empty list in the event dump.
EMPTY_LIST_KEYS = ("option", "cart_products")

FIELD = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())])


def _dump(value: str) -> str:
    """JSON text of a string; escaped throughout where it holds half a surrogate pair, which no encoding can write."""
    text = json.dumps(value, ensure_ascii=False)
    return text if text.isascii() or not _HALF_PAIR.search(text) else json.dumps(value)


def _string(token: str) -> str:
    """The string that a JSON string stands for, with U+FFFD for halves of surrogate pairs."""
    return _HALF_PAIR.sub("\ufffd", json.loads(token)) if "\\" in token else token[1:-1]


def parse(text: str | None, empty_list_keys: frozenset[str] = frozenset()) -> dict[str, str] | list[str] | None:
    """The members of a JSON object, or the elements of an array, each as canonical text; null for anything else.

    Names are the canonical text of the keys. An empty string held under one of ``empty_list_keys``, or in a list
    held there, at any depth, becomes an empty list."""
    found: dict[str, str] | list[str] | None = None
    name = ""
    out: list[str] = []  # of the member being read
    # An open object: where its members begin and end in ``out``, by key, and the last key. An open array: nothing.
    inside: list[tuple[dict, list] | None] = []
    listed: list[bool] = []  # whether empty strings become lists, by open bracket
    under, expected, at = False, _VALUE, 0
    for token in _TOKEN.finditer(text or ""):
        if token.start() != at:
            return None
        at, kind = token.end(), token.lastindex
        piece = token[kind]
        if kind == _STRING and "\\" in piece:
            piece = _dump(json.loads(piece))
        if expected in (_KEY, _FIRST_KEY) and kind == _STRING:
            if len(inside) == 1:
                name = piece
            else:
                spans, last = inside[-1]
                if last:
                    spans[last[0]] = spans[last[0]][0], len(out)
                if piece in spans:
                    first, end = spans[piece]
                    out[first:end] = [""] * (end - first)
                spans[piece], last[:] = (len(out), 0), [piece]
                out.append(piece + ": ")
            under = bool(empty_list_keys) and _string(piece) in empty_list_keys
            expected = _COLON
            continue
        if kind == _SIGN:
            if piece == ":" and expected == _COLON:
                expected = _VALUE
            elif piece == "," and expected == _AFTER and inside:
                expected = _VALUE if inside[-1] is None else _KEY
                under = listed[-1]
                if len(inside) > 1:
                    out.append(", ")
            else:
                return None
            continue
        if kind == _CLOSE:
            if not inside or (inside[-1] is None) != (piece == "]") or expected not in (_AFTER, _FIRST_VALUE if piece == "]" else _FIRST_KEY):
                return None
            inside.pop()
            listed.pop()
            if not inside:
                return found if not text[at:].strip(" \t\n\r") else None
            out.append(piece)
        elif expected not in (_VALUE, _FIRST_VALUE):
            return None
        elif kind == _OPEN:
            if not inside:
                found = {} if piece == "{" else []
            else:
                out.append(piece)
            inside.append(({}, []) if piece == "{" else None)
            listed.append(under)
            expected = _FIRST_KEY if piece == "{" else _FIRST_VALUE
            continue
        elif not inside:
            return None
        else:
            out.append("[]" if under and piece == '""' else piece)
        expected = _AFTER
        if len(inside) == 1:
            if isinstance(found, dict):
                found[name] = "".join(out)
            else:
                found.append("".join(out))
            out.clear()
    return None


def object_text(members: dict[str, str]) -> str:
    return "{" + ", ".join([f"{name}: {value}" for name, value in members.items()]) + "}"


def kind_of(value: str | None) -> str | None:
    """``'string'``, ``'number'``, ``'boolean'``, ``'object'`` or ``'array'``; null for null and for nothing."""
    if value is None or value == "null":
        return None
    return {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean"}.get(value[0], "number")


def text_of(value: str | None) -> str | None:
    """A value as text: a string as it is, another value as its JSON text, null as null."""
    if value is None or value == "null":
        return None
    return _string(value) if value[0] == '"' else value


def _object(text: str | None, empty_list_keys: frozenset[str] = frozenset()) -> dict[str, str] | None:
    found = parse(text, empty_list_keys)
    return found if isinstance(found, dict) else None


@F.pandas_udf(T.StringType())
def json_object_text(texts: pd.Series) -> pd.Series:
    """Canonical JSON text of an object, or null when the text is not exactly one JSON object."""
    return texts.map(lambda t: None if (v := _object(t)) is None else object_text(v))


def cleaned_document(keys: Iterable[str] = EMPTY_LIST_KEYS):
    """A column function: canonical JSON text of the cleaned document (``_id`` as text), or null for a bad line."""
    wanted = frozenset(keys)

    @F.pandas_udf(T.StringType())
    def clean(texts: pd.Series) -> pd.Series:
        def one(text):
            members = _object(text, wanted)
            if members is None:
                return None
            if (key := members.get('"_id"')) and key[0] != '"':
                members['"_id"'] = _dump(key)
            return object_text(members)

        return texts.map(one)

    return clean


def json_fields(doc: Column, *names: str) -> Column:
    """A struct with one field for each of the top-level ``names`` of an object: its ``kind`` (see ``kind_of``) and
    its ``text`` (see ``text_of``)."""
    keys = [json.dumps(name, ensure_ascii=False) for name in names]

    @F.pandas_udf(T.StructType([T.StructField(name, FIELD) for name in names]))
    def fields(texts: pd.Series) -> pd.DataFrame:
        rows = [[{"kind": kind_of(v), "text": text_of(v)} for v in map((_object(t) or {}).get, keys)] for t in texts]
        return pd.DataFrame(rows, columns=list(names))

    return fields(doc)


@F.pandas_udf(T.ArrayType(T.StringType()))
def json_keys(texts: pd.Series) -> pd.Series:
    """Names of the top-level fields of an object."""
    return texts.map(lambda t: [_string(k) for k in _object(t) or {}])


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def json_field_texts(texts: pd.Series) -> pd.Series:
    """All top-level fields of an object as text, by name."""
    return texts.map(lambda t: {_string(k): text_of(v) for k, v in (_object(t) or {}).items()})


def json_without_field(field: str):
    """A column function: canonical JSON text of an object without one top-level field."""
    key = json.dumps(field, ensure_ascii=False)

    @F.pandas_udf(T.StringType())
    def without(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (v := _object(t)) is None else object_text({k: x for k, x in v.items() if k != key}))

    return without


@F.pandas_udf(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("objects", T.ArrayType(T.StringType())),
]))
def json_object_list(texts: pd.Series) -> pd.DataFrame:
    """A JSON file body as its objects: ``kind`` is ``'object'`` (one element) or ``'array'`` (one
    element per array item, null for items that are not objects); null for any other body."""
    rows = []
    for found in map(parse, texts):
        if isinstance(found, dict):
            rows.append(("object", [object_text(found)]))
        else:
            rows.append((None, None) if found is None else ("array", [x if x[0] == "{" else None for x in found]))
    return pd.DataFrame(rows, columns=["kind", "objects"])
