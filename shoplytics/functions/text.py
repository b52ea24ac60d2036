"""Text cleaning and casts that cannot fail.

Spark's own ``trim`` only removes ASCII spaces, and a plain cast accepts text such as ``'12d'`` or
``'NaN'`` and fails under ANSI mode. These helpers state the accepted text with a pattern first and
only then cast, so results do not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters removed by `utrim`: ASCII white space, NEL, and the Unicode space separators
# (U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WHITESPACE = (
    " \t\n\u000b\u000c\r\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_TEXT = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def blank_to_unknown(c, label: str = "Unknown") -> Column:
    """Trimmed text; null or blank becomes ``label``; other placeholders such as ``'-'`` stay."""
    t = utrim(c)
    return F.when(t.isNull() | (t == ""), F.lit(label)).otherwise(t)


def safe_int_text(c, trim: bool = True) -> Column:
    """The text as a 64-bit integer when it is an optional sign and digits within range, else null."""
    t = utrim(c) if trim else _col(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def safe_long(c, default: int = -1, trim: bool = True) -> Column:
    """Integer key from text, ``default`` (``-1``) when missing or not an integer."""
    return F.coalesce(safe_int_text(c, trim=trim), F.lit(default).cast("long"))


def plain_number(c, default: float = 0.0) -> Column:
    """Trimmed text read as a plain decimal number (sign, digits, '.' fraction, exponent), else ``default``.

    So ``'1,094.00'`` and ``'880,00'`` count as ``default``: this is the warehouse's historic rule.
    """
    t = utrim(c)
    value = F.when(t.rlike(PLAIN_DECIMAL_TEXT), t.try_cast("double"))
    return F.coalesce(value, F.lit(default).cast("double"))


def localized_number(c, default: float = 0.0) -> Column:
    """Like `plain_number`, but also reads thousands separators and decimal commas.

    With both ',' and '.' present the last one is the decimal mark and the other is dropped; with only
    commas, a single comma followed by one or two digits is the decimal mark, otherwise commas are
    dropped. Text with several '.' marks alone, or anything else, gives ``default``.
    """
    t = utrim(c)
    has_comma = F.instr(t, ",") > 0
    has_dot = F.instr(t, ".") > 0
    shaped = t.rlike(r"^[0-9][0-9.,]*$")
    last_comma = F.length(t) - F.locate(",", F.reverse(t)) + 1
    last_dot = F.length(t) - F.locate(".", F.reverse(t)) + 1
    both = (
        F.when(last_dot > last_comma, F.regexp_replace(t, ",", ""))
        .otherwise(F.translate(F.regexp_replace(t, r"\.", ""), ",", "."))
    )
    commas_only = (
        F.when(t.rlike(r"^[0-9]+,[0-9]{1,2}$"), F.translate(t, ",", "."))
        .otherwise(F.regexp_replace(t, ",", ""))
    )
    normalised = (
        F.when(has_comma & has_dot, both)
        .when(has_comma, commas_only)
        .otherwise(t)
    )
    localized = F.when(
        shaped & ~t.rlike(PLAIN_DECIMAL_TEXT) & (has_comma | has_dot),
        F.when(normalised.rlike(PLAIN_DECIMAL_TEXT), normalised.try_cast("double")),
    )
    plain = F.when(t.rlike(PLAIN_DECIMAL_TEXT), t.try_cast("double"))
    return F.coalesce(plain, localized, F.lit(default).cast("double"))
