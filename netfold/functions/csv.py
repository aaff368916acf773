"""CSV expressions: quote state across physical lines and field splitting.

The dialect is the one the logs are written in: comma separator; a field that
*opens* with a double quote runs to its closing quote, may hold commas and line
breaks, and two quotes inside it stand for one; text after the closing quote up
to the next comma is appended verbatim; a quote anywhere else is an ordinary
character.

A record may span several physical lines when a quoted field holds a line
break.  Whether a line ends inside an open quoted field depends only on whether
it started inside one, so every line has a transition ``(f0, f1)``: the state
at its end when it starts outside (``f0``) or inside (``f1``) a quoted field.
The scan in :mod:`netfold.sources.records` composes these transitions in line
order.  All patterns use possessive quantifiers, which Java matches without
backtracking or recursion, so very long lines are safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A closed quoted field: opening quote, quoted text ("" stands for one quote),
# closing quote.
_QUOTED = r'"(?:[^"]|"")*+"'
# Complete fields followed by a comma, consumed one at a time from a field
# start, then a quoted field left open at the end of the text.
_OPEN_AT_END = r'(?:' + _QUOTED + r'[^,]*+,|[^",][^,]*+,|,)*+"(?:[^"]|"")*+\z'
# Starting outside quotes, the text ends inside an open quoted field.
ENDS_OPEN_FROM_OUTSIDE = r"\A" + _OPEN_AT_END
# Starting inside a quoted field, the text ends inside one: either the field
# never closes, or it closes and a later field is left open.
ENDS_OPEN_FROM_INSIDE = r'\A(?:[^"]|"")*+(?:\z|"[^,]*+,' + _OPEN_AT_END + ")"
# One field of a record that has a comma put in front of it: a quoted field
# (closed, with any trailing text, or open to the end) or plain text.
_FIELD = r',("(?:[^"]|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED_PART = r'(?s)\A"((?:[^"]|"")*+)'
_AFTER_CLOSE = r'(?s)\A"(?:[^"]|"")*+"(.*)\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(text: Column | str, line_no: Column | str) -> Column:
    """Line text as the parser sees it: a leading U+FEFF dropped from line 1 and one trailing CR dropped."""
    t = _col(text)
    no_bom = F.when((_col(line_no) == 1) & t.startswith("\ufeff"), t.substr(F.lit(2), F.length(t))).otherwise(t)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def ends_open_from_outside(line: Column | str) -> Column:
    """f0: the line, started outside any quoted field, ends inside an open one."""
    t = _col(line)
    return F.when(F.instr(t, '"') == 0, F.lit(False)).otherwise(t.rlike(ENDS_OPEN_FROM_OUTSIDE))


def ends_open_from_inside(line: Column | str) -> Column:
    """f1: the line, started inside a quoted field, still ends inside one."""
    t = _col(line)
    return F.when(F.instr(t, '"') == 0, F.lit(True)).otherwise(t.rlike(ENDS_OPEN_FROM_INSIDE))


def unquote(field: Column) -> Column:
    """Value of one raw field: quotes resolved for a quoted field, verbatim otherwise."""
    inner = F.replace(F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _AFTER_CLOSE, 1)
    return F.when(field.startswith('"'), F.concat(inner, tail)).otherwise(field)


def raw_fields(text: Column | str) -> Column:
    """All fields of a text that starts outside quotes, as they are written; the last may be left open."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(text)), F.lit(_FIELD), F.lit(1))


def split_record(record: Column | str) -> Column:
    """All fields of a complete record, unquoted, as ARRAY<STRING>.

    Records without a quote take the fast path of a plain split.
    """
    r = _col(record)
    quoted = F.transform(raw_fields(r), unquote)
    return F.when(F.instr(r, '"') == 0, F.split(r, ",", -1)).otherwise(quoted)


def field_at(fields: Column | str, position: Column | str) -> Column:
    """Field at a 1-based position, null when the record has fewer fields."""
    f = _col(fields)
    p = _col(position)
    return F.when(p <= F.size(f), F.element_at(f, p.cast("int")))


def record_field(record: Column | str, position: Column | str) -> Column:
    """One field of a complete record, at a 1-based position; null when it has fewer.  The others stay as they are written."""
    r, p = _col(record), _col(position).cast("int")
    return F.when(F.instr(r, '"') == 0, F.try_element_at(F.split(r, ",", -1), p)).otherwise(unquote(F.try_element_at(raw_fields(r), p)))


def csv_field(value: Column | str) -> Column:
    """Text of one value as written to a CSV file.

    A value holding a comma, double quote, CR or LF is wrapped in quotes with
    inner quotes doubled; anything else is written verbatim.
    """
    v = _col(value)
    needs_quotes = v.rlike('[,"\r\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
