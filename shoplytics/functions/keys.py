"""Surrogate keys: 64-bit hashes of text parts.

Parts are trimmed, a null part counts as ``''``, and parts are joined with a separator that
cannot occur in keys, so ``('ab', 'c')`` and ``('a', 'bc')`` get different keys.

Two hash forms are offered. ``md5`` (default) keeps the first 15 hex digits of the MD5 of the joined
text: a non-negative 60-bit value that any SQL engine with ``md5`` reproduces. ``xxhash64`` is
cheaper and 64 bits wide; prefer it for key spaces beyond about 10^8 values, where 60 bits start
to collide.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shoplytics.functions.text import utrim

SEPARATOR = "\u001f"


def surrogate_key(*parts, method: str = "md5") -> Column:
    cols = [F.coalesce(utrim(p), F.lit("")) for p in parts]
    joined = F.concat_ws(SEPARATOR, *cols)
    if method == "md5":
        return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("long")
    if method == "xxhash64":
        return F.xxhash64(joined)
    raise ValueError(f"unknown key method {method!r}")
