"""HTML character references, decoded with column expressions in one pass.

All named references that end in a semicolon are known, and decimal and
hexadecimal ones. A reference without its semicolon, or with an unknown name, is
left as written (``?a=1&lang=fr`` stays).
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkwatch.functions.text import let

REFERENCE = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
#: Separate the entries of the name table; no name and no decoded text holds them.
_ENTRY, _VALUE = "\u0001", "\u0002"
#: Numbers 128 to 159 stand for the characters that Windows-1252 has there.
_WINDOWS = {f"#{n}": bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)}
_TABLE = _ENTRY.join(f"{name}{_VALUE}{text}" for name, text in ({k[:-1]: v for k, v in html5.items() if k[-1] == ";"} | _WINDOWS).items())


def _named() -> Column:
    """The name table as one constant map."""
    return F.str_to_map(F.lit(_TABLE), F.lit(_ENTRY), F.lit(_VALUE))


def _text_of(name: Column) -> Column:
    """The text that a reference stands for, without its ``&`` and ``;``; null for an unknown name.

    Zero, surrogates and numbers beyond Unicode become the replacement character.
    """
    digits = F.regexp_replace(name, "^#[xX]?0*", "")
    number = F.when(F.length(digits) > 7, F.lit(0x110000)).when(
        F.lower(name).startswith("#x"), F.conv(digits, 16, 10).try_cast("bigint")
    ).otherwise(digits.try_cast("bigint"))

    def character(n: Column) -> Column:
        valid = (n > 0) & (n < 0x110000) & ~n.between(0xD800, 0xDFFF)
        plain = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, n).otherwise(F.lit(0xFFFD))), 8, "0")), "UTF-32")
        return F.coalesce(F.when(n.between(128, 159), F.try_element_at(_named(), F.concat(F.lit("#"), n.cast("string")))), plain)

    return F.when(name.startswith("#"), let(F.coalesce(number, F.lit(0)), character)).otherwise(F.try_element_at(_named(), name))


def decode_entities(c: Column) -> Column:
    """Decode character references in ``c``; what a reference decodes to is not read again."""

    def joined(s: Column) -> Column:
        names = F.regexp_extract_all(s, F.lit(REFERENCE), 1)
        texts = F.transform(names, lambda n: F.coalesce(_text_of(n), F.concat(F.lit("&"), n, F.lit(";"))))
        return F.array_join(F.zip_with(F.split(s, REFERENCE, -1), texts, lambda gap, text: F.concat(gap, F.coalesce(text, F.lit("")))), "")

    return let(c, lambda s: F.when(s.contains("&"), joined(s)).otherwise(s))
