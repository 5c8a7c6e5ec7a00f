"""Column expressions shared by the operators that run entirely as DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)     # then lower() changes nothing else, and is faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
