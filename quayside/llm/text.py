"""Column expressions for texts whose words are split at ASCII white space."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is; null gives ''."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                       string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
