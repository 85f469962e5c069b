"""Words of names and texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of letters and digits of any script.
WORD = r"[\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """The lower-case words of a text, in order; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(WORD), F.lit(0))
