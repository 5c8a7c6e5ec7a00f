"""Privacy requests: every stored document that names a person, and a store without them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.session import ship_by_value

ship_by_value(__name__)

#: Letters and digits of any script; the part before the @ may also hold ._%+- and the part after it .-
ADDRESS = re.compile(r"[\w.%+-]+@(?:[^\W_]|[.-])+")


def _refuse(constant: str):
    raise ValueError(constant)


def _strings(value) -> Iterator[str]:
    """All string values below ``value``. Objects are lists of pairs, so that repeated keys lose none."""
    open_ = [value]
    while open_:
        found = open_.pop()
        if isinstance(found, str):
            yield found
        elif isinstance(found, list):
            open_ += found
        elif isinstance(found, tuple):
            open_.append(found[1])


def named_in(message: str | None, requested: list[str]) -> list[str]:
    """The requested addresses (in lower case) that a stored document names.

    Addresses in keys do not count. A document that is not a JSON object names
    every address that its text contains.
    """
    if message is None:
        return []
    try:
        record = json.loads(message, parse_constant=_refuse, object_pairs_hook=list)
        if not message.lstrip().startswith("{"):
            raise ValueError("not an object")
    except (ValueError, RecursionError):
        return [a for a in requested if a in message.lower()]
    found = {a.rstrip(".").lower() for text in _strings(record) if "@" in text for a in ADDRESS.findall(text)}
    return [a for a in requested if a in found]


def named_addresses(message: Column, requested: list[str]) -> Column:
    """The requested addresses that a document names, as an array.

    Most documents show without being read as JSON that they name none: an address
    can only hide in text that has escaped characters.
    """
    wanted = sorted({a.lower() for a in requested})

    @F.pandas_udf("array<string>")
    def look(messages: pd.Series) -> pd.Series:
        return messages.map(lambda m: named_in(m, wanted))

    text, possible = F.lower(message), message.contains("\\")
    for address in wanted:
        possible = possible | text.contains(address)
    return F.when(possible, look(F.when(possible, message))).otherwise(F.array().cast("array<string>"))


def answer_requests(docs: DataFrame, requested: list[str], out: str) -> DataFrame:
    """``address``, ``mail_id``, ``ingest_ts`` and ``message`` of every document that names a requested address.

    They are written to ``<out>/exports``, a folder for each address, and all other
    documents to ``<out>/store``, which replaces the store of an earlier run whole:
    no older version of it stays behind.
    """
    names = docs.withColumn("named", named_addresses(F.col("message"), requested))
    exports = names.select(F.explode("named").alias("address"), "mail_id", "ingest_ts", "message")
    exports.repartition("address", "mail_id").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "address").parquet(f"{out}/exports")
    names.where(F.size("named") == 0).drop("named").write.mode("overwrite").parquet(f"{out}/store")
    found = docs.sparkSession.read.schema("mail_id long, ingest_ts timestamp, message string, address string")
    return found.parquet(f"{out}/exports").select("address", "mail_id", "ingest_ts", "message")
