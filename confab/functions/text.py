"""Text cleaning as JVM-side column expressions."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: \s under Unicode rules
# plus the four ASCII separators \x1c-\x1f.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _STRIP, "")


def strip_tags(col: Column) -> Column:
    """Delete every ``<...>`` tag."""
    return F.regexp_replace(col, r"<[^>]+>", "")


def delete_entities(col: Column) -> Column:
    """Delete everything from an ``&`` through the next ``;`` (the page cleaner's rule)."""
    return F.regexp_replace(col, r"&[^;]+;", "")


# All named character references of HTML; the first ones are by far the most frequent and are found first.
NAMED_ENTITIES = {name: html5[f"{name};"] for name in ("quot", "amp", "lt", "gt", "nbsp")} | {
    name.removesuffix(";"): text for name, text in html5.items() if name.endswith(";")
}
#: Old names that HTML also reads without a semicolon, the longest first.
BARE_ENTITIES = sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
#: HTML reads the numbers 128 to 159 as the characters of Windows-1252, where it has one.
WINDOWS_CHARACTERS = {str(n): bytes([n]).decode("cp1252") for n in range(128, 160) if n not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}


def parse_json(col: Column | str) -> Column:
    """The JSON text as a variant, NULL where it can't be parsed; strings in it may be of any length."""
    return F.from_json(col, "variant", {"maxStringLen": str((1 << 31) - 1)})


def _codepoint_to_text(code: Column) -> Column:
    """The character of a Unicode code point, via its UTF-32 bytes."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


REFERENCE = r"^(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]{0,31}(?=;))"


def _code_of(ref: Column) -> Column:
    """The number of ``#123`` or ``#x7B``; one beyond Unicode, however long, is the first number after it."""
    is_hex = ref.startswith("#x") | ref.startswith("#X")
    digits = F.regexp_replace(ref, "^#[xX]?0*", "")
    short = F.concat(F.lit("0"), F.substring(digits, 1, 8))
    number = F.when(is_hex, F.conv(short, 16, 10)).otherwise(short).cast("bigint")
    return F.when(ref.startswith("#"), F.when(F.length(digits) > 8, F.lit(0x110000)).otherwise(number))


def decode_entities(col: Column) -> Column:
    """Decode HTML character references once, the way an HTML unescape does.

    The text is split at every ``&``; each piece that starts with a reference
    (``name;``, ``#123`` or ``#x7B`` with or without ``;``, or one of the old names
    that need none) has it replaced, so ``&amp;quot;`` becomes ``&quot;`` and not
    ``"``.  Unknown names stay as written.  Each step is its own ``transform`` so
    every value is computed once per piece.  Pass a column reference: the argument
    is read three times.
    """
    entity_map = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string,string>")
    windows_map = F.from_json(F.lit(json.dumps(WINDOWS_CHARACTERS)), "map<string,string>")
    bare = f"^({'|'.join(BARE_ENTITIES)})"
    pieces = F.split(col, "&", -1)
    found = F.transform(F.slice(pieces, 2, 1 << 30), lambda p: F.struct(p.alias("p"), F.regexp_extract(p, REFERENCE, 1).alias("ref")))
    known = F.transform(
        found,
        lambda x: F.struct(
            x["p"].alias("p"),
            F.when(x["ref"].startswith("#") | F.element_at(entity_map, x["ref"]).isNotNull(), x["ref"]).otherwise(F.regexp_extract(x["p"], bare, 1)).alias("ref"),
        ),
    )
    with_code = F.transform(known, lambda x: F.struct(x["p"].alias("p"), x["ref"].alias("ref"), _code_of(x["ref"]).alias("code")))

    def piece(x: Column) -> Column:
        ref, code = x["ref"], x["code"]
        outside = (code == 0) | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF)
        # Control characters and numbers that Unicode keeps unassigned for good are left out.
        left_out = code.between(1, 8) | (code == 11) | code.between(14, 31) | (code == 127) | code.between(0xFDD0, 0xFDEF) | (code.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE)
        number = F.when(outside, "\ufffd").when(left_out, "").otherwise(F.coalesce(F.element_at(windows_map, code.cast("string")), _codepoint_to_text(code)))
        decoded = F.when(ref == "", None).when(ref.startswith("#"), number).otherwise(F.element_at(entity_map, ref))
        rest = F.regexp_replace(F.substring(x["p"], F.length(ref) + 1, 1 << 30), "^;", "")
        return F.when(decoded.isNull(), F.concat(F.lit("&"), x["p"])).otherwise(F.concat(decoded, rest))

    head = F.element_at(pieces, 1)
    return F.when(col.isNull(), None).when(~col.contains("&"), col).otherwise(
        F.concat(head, F.array_join(F.transform(with_code, piece), ""))
    )
