"""Mailbox addresses inside free-form sender strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mailbox_address(sender: Column) -> Column:
    """The text inside the last ``<...>`` pair, else the whole value; trimmed,
    lower-cased. Null when the result is null, empty or has no ``@``, so
    malformed senders form one group."""
    inside = F.regexp_extract(sender, r"(?s)^.*<([^>]*)>", 1)
    addr = F.lower(F.btrim(F.when(sender.rlike(r"<[^>]*>"), inside).otherwise(sender), F.lit(" \t\r\n")))
    return F.when(addr.contains("@"), addr)
