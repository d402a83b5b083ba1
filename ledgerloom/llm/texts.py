"""Column helpers for texts: ASCII lower case, words and white space.

Word and line rules here are stated on code points, so that every job (and every
language it is checked in) splits a text alike: letters outside ASCII keep their case
and count as word characters, and only the six ASCII white-space characters are space.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A character outside words: ASCII other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Lower-cased words of a text in order; null and word-less texts give an empty array."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` or a lambda in it reads it."""
    return F.transform(F.array(value), use)[0]


def without_spaces(text: Column) -> Column:
    """``text`` with all ASCII white space deleted. Looking for a character costs far less
    than replacing it, and most texts hold only blanks and line ends."""
    def drop(spaces: str) -> Column:
        return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), spaces, text)

    others = reduce(Column.__or__, (F.contains(text, F.lit(space)) for space in "\t\x0b\f\r"))
    return F.when(others, drop(" \n\t\x0b\f\r")).otherwise(drop(" \n"))
