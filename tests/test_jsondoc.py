"""JSON text read and edited token by token, against Python's parser."""

from __future__ import annotations

import json
import random

import pytest

from shoplytics.functions.jsondoc import EMPTY_LIST_KEYS, object_text, parse

GOOD = ["1", "-0", "1.50", "1e4", '"a"', '""', '"\\u00e9\\n"', '"\\ud83d"', "null", "true", '"é"']
BAD = ["01", "+1", ".5", "1.", "nul", '"\x01"', '"\\x"', "NaN", "'a'", ""]


def made_up_value(rng, depth):
    if depth == 0 or rng.random() < 0.4:
        return rng.choice(GOOD if rng.random() < 0.97 else BAD)
    space = lambda: rng.choice(["", "", " ", "\n\t"] if rng.random() < 0.99 else ["\x0b", "x"])
    items = [made_up_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if rng.random() < 0.5:
        return "[" + space() + ",".join(items) + space() + rng.choice(["]"] * 30 + [",]", "}"])
    keys = ['"a"', '"b"', '"option"', '"\\u0061"', '"cart_products"']
    return "{" + ",".join(rng.choice(keys) + space() + ":" + space() + i for i in items) + rng.choice(["}"] * 30 + [",}", "}}", ""])


def parsed(text):
    def no_constant(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_constant=no_constant)
    except ValueError:
        return None


def with_empty_lists(value, under=False):
    if isinstance(value, dict):
        return {k: with_empty_lists(v, k in EMPTY_LIST_KEYS) for k, v in value.items()}
    if isinstance(value, list):
        return [with_empty_lists(v, under) for v in value]
    return [] if under and value == "" else value


def test_random_texts():
    rng = random.Random(1)
    for _ in range(30_000):
        text = made_up_value(rng, 4) + rng.choice([""] * 20 + [" ", " x", "{}"])
        want, got, cleaned = parsed(text), parse(text), parse(text, frozenset(EMPTY_LIST_KEYS))
        if isinstance(want, dict):
            assert json.loads(object_text(got)) == want, text
            assert json.loads(object_text(cleaned)) == with_empty_lists(want), text
        else:
            assert (None if got is None else [json.loads(x) for x in got]) == (want if isinstance(want, list) else None), text


# Texts that parsers change or refuse: a number beyond a double, a long fraction, deep nesting, a very long integer.
HARD = ['{"v": 1e400}', '{"v": 0.12345678901234567890123}', '{"v": ' + "[" * 1500 + "]" * 1500 + "}", '{"v": ' + "9" * 5000 + "}"]


@pytest.fixture(scope="module")
def hard_lines(spark):
    rows = [("summary_1.jsonl", i, text[:-1] + ', "_id": "x%d", "collection": "add_to_cart_action"}' % i) for i, text in enumerate(HARD)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")
