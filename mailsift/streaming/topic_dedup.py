"""Drop re-sent records from a topic stream.

A record repeats an earlier one when both have the same non-null key and the
same value text. Records are grouped by (key, SHA-256 of the value): the
32-byte digest stands in for the text in the shuffle and in the state store,
which keeps one flag per distinct record. Within a micro-batch the record at
the lowest (partition, offset) is the one kept; records of later batches with
a seen digest are dropped. Records without a key are never repeats and pass
straight through, outside the state store.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mailsift.session import ship_by_value
from mailsift.streaming import EVERY_30_SECONDS

ship_by_value(__name__)

RECORD_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("record_key", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
SEEN_SCHEMA = T.StructType([T.StructField("seen", T.BooleanType())])
COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def earliest_row(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame | None:
    """The first row by ``order`` over a group's Arrow chunks, holding one
    chunk at a time, so a record sent very often never sits whole in memory.

    Most groups are a single row, which is passed on as it is."""
    best = None
    for chunk in chunks:
        if len(chunk) > 1:
            chunk = chunk.sort_values(order, kind="stable").iloc[:1]
        if best is None or best.empty:
            best = chunk
        elif not chunk.empty and tuple(chunk[order].iloc[0]) < tuple(best[order].iloc[0]):
            best = chunk
    return None if best is None or best.empty else best


def keep_first(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        for _ in batches:
            pass
        return
    first = earliest_row(batches, ["topic_partition", "topic_offset"])
    if first is None:
        return
    state.update((True,))
    yield first[COLUMNS]


def drop_resent(records: DataFrame) -> DataFrame:
    keyed = records.where(F.col("record_key").isNotNull()).withColumn(
        "digest", F.sha2(F.col("value"), 256))
    kept = (keyed.groupBy("record_key", "digest")
            .applyInPandasWithState(keep_first, RECORD_SCHEMA, SEEN_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))
    unkeyed = records.where(F.col("record_key").isNull()).select(*COLUMNS)
    return kept.unionByName(unkeyed)


def dedup_stream(records: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    return (drop_resent(records.select(*COLUMNS)).writeStream.format("parquet")
            .outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_30_SECONDS)).start(out_path))
