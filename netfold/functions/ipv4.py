"""IPv4 address expressions: validation, numeric sort key, octets, spelling.

Addresses are kept as the text found in the log.  Validation accepts what the
combine job can both recognise and sort: four dot-separated parts, each a decimal
number 0-255 without a leading zero or an octal-looking part (a ``0`` followed by
octal digits whose octal value is at most 255), then optional trailing white
space.  The sort key reads every part as a decimal number, so ``010`` sorts as
ten.  All expressions are null-safe and never throw under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One part of a tolerated address: 250-255, 200-249, 100-199, 1-99 without a
# leading zero, or '0' followed by octal digits worth at most 0377 (this
# includes '0' itself).
_PART = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|0+[0-3]?[0-7]{0,2})"
# One part of a canonical address: 0-255 without a leading zero.
_STRICT_PART = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
# White space tolerated after the last part: space, tab, LF, VT, FF, CR.
_TRAILING_SPACE = r"[ \t\n\x0B\f\r]"

VALID_ADDRESS_PATTERN = rf"\A{_PART}(?:\.{_PART}){{3}}{_TRAILING_SPACE}*\z"
CANONICAL_ADDRESS_PATTERN = rf"\A{_STRICT_PART}(?:\.{_STRICT_PART}){{3}}\z"
_KEY_PARTS_PATTERN = r"\A([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_address(addr: Column | str) -> Column:
    """True for address text the combine job keeps (null input gives false)."""
    return F.coalesce(_col(addr).rlike(VALID_ADDRESS_PATTERN), F.lit(False))


def is_canonical_address(addr: Column | str) -> Column:
    """True for canonical dotted-quad text: parts 0-255, no leading zeros, nothing around."""
    return F.coalesce(_col(addr).rlike(CANONICAL_ADDRESS_PATTERN), F.lit(False))


def address_key(addr: Column | str) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d with each part read as decimal; null when not four numeric parts.

    Parts with many leading zeros or octal-looking parts can push the key past
    2^32 - 1; the value is a BIGINT so nothing overflows.
    """
    a = _col(addr)
    parts = [F.regexp_extract(a, _KEY_PARTS_PATTERN, i).try_cast("bigint") for i in range(1, 5)]
    key = parts[0] * F.lit(16777216) + parts[1] * F.lit(65536) + parts[2] * F.lit(256) + parts[3]
    return F.when(a.rlike(_KEY_PARTS_PATTERN), key).cast("bigint")


def octet(addr: Column | str, index: int) -> Column:
    """Part ``index`` (1-based) of the text split at every dot, as INT.

    Null when the part is missing or is not ASCII digits with optional white
    space around them, or does not fit in INT.
    """
    piece = F.get(F.split(_col(addr), r"\.", -1), index - 1)
    digits = F.regexp_extract(piece, r"\A[ \t\n\x0B\f\r]*([0-9]+)[ \t\n\x0B\f\r]*\z", 1)
    return F.when(piece.rlike(r"\A[ \t\n\x0B\f\r]*[0-9]+[ \t\n\x0B\f\r]*\z"), digits.try_cast("int"))


def has_leading_zero(addr: Column | str) -> Column:
    """True when some dot-separated part has two or more characters and starts with '0'."""
    return F.coalesce(_col(addr).rlike(r"(?:\A|\.)0[0-9]"), F.lit(False))


def has_trailing_space(addr: Column | str) -> Column:
    """True when the text ends with white space."""
    return F.coalesce(_col(addr).rlike(r"[ \t\n\x0B\f\r]\z"), F.lit(False))


def dotted_quad(key: Column | str) -> Column:
    """The four bytes of a 32-bit key in decimal, joined by dots."""
    k = _col(key).cast("bigint")
    return F.concat_ws(
        ".",
        F.shiftright(k, 24).bitwiseAND(255).cast("string"),
        F.shiftright(k, 16).bitwiseAND(255).cast("string"),
        F.shiftright(k, 8).bitwiseAND(255).cast("string"),
        k.bitwiseAND(255).cast("string"),
    )
