"""Byte-capped bodies.

Cuts a string to its longest prefix of whole code points whose UTF-8 encoding
has at most ``max_bytes`` bytes. Built-in expressions only: the byte prefix is
taken with ``substring`` on the encoded value, and a prefix that ends inside a
character (invalid UTF-8) is shortened by up to three bytes until it
validates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_utf8(text: Column, max_bytes: int = 1000) -> Column:
    raw = F.encode(text, "UTF-8")
    candidates = [F.try_validate_utf8(F.substring(raw, 1, max_bytes - cut).cast("string"))
                  for cut in range(0, 4) if max_bytes - cut >= 0]
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(F.coalesce(*candidates))
