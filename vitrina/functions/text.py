"""Column expressions for searching, normalising and parsing text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ignoring_case(column: str, search_term: str) -> Column:
    """Check whether the column contains ``search_term``, ignoring case.

    ``%`` and ``_`` are wildcards unless escaped with a backslash.
    """
    pattern = re.sub(
        r"(\\[%_\\])|\\", lambda match: match.group(1) or r"\\", search_term
    )
    return F.col(column).ilike(f"%{pattern}%")


def parse_strict_integer(column: str) -> Column:
    """Parse up to nine digits with an optional sign and surrounding spaces; null otherwise."""
    return F.when(
        F.col(column).rlike(r"\A *[+-]?[0-9]{1,9} *\z"), F.col(column).try_cast("int")
    )


def concat_with_space(first: str, second: str) -> Column:
    """Concatenate two columns with a space, treating null as an empty string."""
    return F.concat_ws("", first, F.lit(" "), second)


def normalize_text(column: str) -> Column:
    """Lowercase Spanish text, strip accents, and collapse and trim whitespace."""
    transliterated = F.translate(F.lower(column), "áéíóúüñ", "aeiouun")
    unaccented = F.regexp_replace(transliterated, r"[\x{0300}-\x{036F}]", "")
    return F.trim(F.regexp_replace(unaccented, r"[ \t\r\n]+", " "))
