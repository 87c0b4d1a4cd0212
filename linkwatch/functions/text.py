"""Text cell normalising as column expressions.

Python's ``str.strip()`` removes Unicode white space *and* the information
separators U+001C..U+001F; Java's ``(?U)\\s`` lacks the separators and SQL
``trim`` only removes U+0020, so the class is spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it, for Java regexes with (?U).
WS_CLASS = r"\s\u001C-\u001F"
_EDGE_WS = rf"(?U)^[{WS_CLASS}]+|[{WS_CLASS}]+\z"
_WS_RUN = rf"(?U)[{WS_CLASS}]+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def collapse_ws(c: Column) -> Column:
    """Turn every run of white space into one space."""
    return F.regexp_replace(c, _WS_RUN, " ")


def clean_text(c: Column) -> Column:
    """Null -> '', strip, and the literal 'None' -> '' (case counts)."""
    s = strip_ws(F.coalesce(c, F.lit("")))
    return F.when(s == F.lit("None"), F.lit("")).otherwise(s)


def nonempty(c: Column) -> Column:
    """Null for '' so that concat_ws skips the part."""
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


# A loose number as Python's float() reads it: decimal with optional sign,
# fraction and exponent, or inf / infinity / nan in any case.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_POS_INF = r"(?i)^\+?(inf|infinity)$"


def reads_greater_than_one(c: Column) -> Column:
    """True when the cell reads as a number greater than 1; false otherwise.

    'nan' is not greater than 1, '+inf' is, '-inf' and junk are not; null is false.
    """
    s = strip_ws(c)
    decimal_gt = s.rlike(_DECIMAL) & (s.try_cast("double") > F.lit(1.0))
    return F.coalesce(decimal_gt | s.rlike(_POS_INF), F.lit(False))


def parse_integer(c: Column) -> Column:
    """Integer text with surrounding white space allowed -> bigint, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column function).

    Column expressions are trees: using a sub-expression twice evaluates it
    twice, and nesting doubles that at each level. Binding through a one-element
    ``transform`` evaluates it once.
    """
    return F.get(F.transform(F.array(value), body), 0)


# The same white-space set spelled out for RE2 (DuckDB SQL), whose \s is ASCII:
# tab to carriage return, the separators U+001C..U+001F, space, next line,
# no-break space, ogham space, the en quad to hair space block, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
RE2_WS_CLASS = (
    r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def clean_text_sql(col: str) -> str:
    """DuckDB SQL text of ``clean_text`` over column ``col``."""
    s = f"regexp_replace(coalesce({col}, ''), '^[{RE2_WS_CLASS}]+|[{RE2_WS_CLASS}]+$', '', 'g')"
    return f"(CASE WHEN {s} = 'None' THEN '' ELSE {s} END)"
