"""Running a Python function over every whole text, in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..session import ship_by_value

#: Texts turned into Python strings at a time.
SLICE = 256


def per_text(df: DataFrame, fn: Callable[..., tuple], fields: str, key: str = "doc_id",
             text: str = "text", more: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and the columns named by the DDL text ``fields``, which ``fn`` makes from each text.

    Every row gives one row. ``fn`` gets the text, None where it is null, and the
    values of the columns ``more``. Other columns of ``df`` are not read, so
    their names never clash with ``fields``.
    """
    schema = StructType([StructField("key", df.schema[key].dataType), *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = zip(*map(fn, *(c.to_pylist() for c in part.columns[1:])))
                columns = [pa.array(c, f.type) for c, f in zip(made, list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return df.select(key, text, *more).mapInArrow(run, schema).withColumnRenamed("key", key)


ship_by_value(__name__)
