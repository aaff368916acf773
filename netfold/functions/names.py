"""Column expressions over log file names.

An input log is named ``<region> <stage>.csv`` or ``<region> <stage> <part>.csv``.
The name alone decides whether a file is read and which environment its rows
belong to; the folder never matters.  Names are judged verbatim: no case
folding, trimming or Unicode normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted names: no dot before the single ".csv" extension, and one or two
# single spaces in the base name, so splitting it at every space gives two or
# three (possibly empty) pieces.  \A and \z anchor the whole string; "$" would
# also match before a final line break.
ACCEPTED_NAME_PATTERN = r"\A[^. ]* [^. ]*(?: [^. ]*)?\.csv\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_accepted(name: Column | str) -> Column:
    """True when ``name`` is an input log name (two or three tokens, extension csv)."""
    return _col(name).rlike(ACCEPTED_NAME_PATTERN)


def base_name(name: Column | str) -> Column:
    """The part of an accepted name before ``.csv``."""
    n = _col(name)
    return n.substr(F.lit(1), F.length(n) - 4)


def environment(name: Column | str) -> Column:
    """Environment label: the first two space-separated pieces of the base name.

    Only meaningful for accepted names.  ``'a  b.csv'`` gives ``'a '`` because the
    pieces are ``'a'``, ``''`` and ``'b'``.
    """
    return F.substring_index(base_name(name), " ", 2)


def name_tokens(name: Column | str) -> Column:
    """Array of the two or three pieces of an accepted name's base, empty pieces kept."""
    return F.split(base_name(name), " ", -1)


def example_environment(name: Column | str) -> Column:
    """Environment as the bundled example derives it, for any name ending in ``.csv``.

    The text before the first ``.csv`` is split on spaces and its first two pieces
    are joined by one space; a name with only one piece has no environment.
    """
    before = F.substring_index(_col(name), ".csv", 1)
    pieces = F.split(before, " ", -1)
    return F.when(F.size(pieces) >= 2, F.concat_ws(" ", pieces[0], pieces[1]))
