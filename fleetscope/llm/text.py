"""Column expressions for words of a text.

A word is a run of characters other than the ASCII white space
``space, tab, line feed, vertical tab, form feed, carriage return``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text. Runs inside generated code: each word
    shrinks to one letter and the white space goes, so the length is the count."""
    letters = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x"), ASCII_SPACE, "")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")
