"""Periodic runs: stretches of words that repeat the same few words over and over.

Runs are found with a dictionary of basic factors. For each power of two, every
place of a text gets the name of the factor of that length that starts there; a
factor's name is made from the names of its two halves. A place and the next
occurrence of its factor propose their distance as a period. Inside a run,
occurrences form an arithmetic progression: neighbouring places then propose the
same period, and together they span the whole run. Periods over half the
factor's length and up to all of it are read off each level, so that no run is
found twice, and an occurrence nearer by would have shown a smaller period.

Only factors that occur twice in a text can be part of longer ones that do, so
all others leave the dictionary early. The texts of a batch are searched
together, as one array of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..session import ship_by_value

SPACE = " \t\n\x0b\x0c\r"
#: Texts searched together.
SLICE = 512
FIELDS = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def find_runs(codes: np.ndarray, least_words: int = 6, least_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in ``codes``, by start, then period.

    A run cannot be extended on either side; it has ``least_words`` codes and
    ``least_repeats`` periods at least.
    """
    at, names, size = np.arange(len(codes)), codes, 1
    name_at = np.full(len(codes), -1)
    found = [np.empty((3, 0), np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        places, same = at[order], np.diff(names[order]) == 0
        distance = np.where(same, np.diff(places), 0)
        proposed = (distance > size // 2) & (distance <= size)
        by_place = np.argsort(places[:-1][proposed])
        begin, period = places[:-1][proposed][by_place], distance[proposed][by_place]
        if len(begin):
            first = np.flatnonzero(np.append(True, (np.diff(begin) != 1) | (np.diff(period) != 0)))
            last = np.append(first[1:], len(begin)) - 1
            length = begin[last] - begin[first] + size + period[first]
            found.append(np.stack([begin[first], length, period[first]])[
                :, length >= np.maximum(least_words, least_repeats * period[first])])
        twice = np.append(same, False) | np.append(False, same)
        named = np.sort(places[twice])
        name_at[places[twice]] = np.cumsum(np.append(0, ~same))[twice]
        at = named[named + size < len(codes)]
        at = at[name_at[at + size] >= 0]
        names = name_at[at] * len(codes) + name_at[at + size]
        name_at[named] = -1
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(texts: pa.Array, **limits) -> tuple[pa.Array, pa.Array]:
    """Runs of every text, and its words without the repeats, joined by spaces."""
    split = pc.split_pattern_regex(pc.utf8_trim(pc.fill_null(texts, ""), SPACE), f"[{SPACE}]+")
    words, sizes = split.flatten(), pc.list_value_length(split).to_numpy()
    bounds = np.append(0, np.cumsum(sizes))
    code = words.dictionary_encode()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    start, length, period = find_runs(code.indices.to_numpy() + owner * len(code.dictionary), **limits)

    # A word goes if more repeats have begun than ended before it.
    open_repeats = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    kept = np.cumsum(open_repeats)[:-1] == 0
    kept_bounds = np.append(0, np.cumsum(kept))[bounds]
    left = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept)))
    text = owner[start]
    runs = pa.StructArray.from_arrays([pa.array(start - bounds[text]), pa.array(length), pa.array(period)],
                                      ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(sizes) + 1))
    collapsed = pc.binary_join(left, " ")
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pc.if_else(texts.is_null(), None, collapsed)


def most_repeated(runs: Column) -> Column:
    """The run with most periods; among equals the first, then the one of smallest period. Null if there is none."""
    best = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return F.when(best.isNotNull(), F.struct(best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period")))


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 6,
                  least_repeats: int = 4) -> DataFrame:
    """``key``, ``runs``, ``most_repeated`` and ``collapsed`` for every row.

    A run is ``start`` (a word's number, from 0), ``length`` and ``period`` in
    words. ``collapsed`` has the words, separated by single spaces, without those
    that repeat a run's first period. A null text has no runs and stays null.
    Rows are judged one by one, so repeated and null keys do not matter.
    """
    schema = StructType([StructField("key", documents.schema[key].dataType), *StructType.fromDDL(FIELDS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = _collapse(part.column(1), least_words=least_words, least_repeats=least_repeats)
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([part.column(0), *made], arrow)], schema=arrow)

    found = documents.select(key, text).mapInArrow(run, schema)
    return found.select(F.col("key").alias(key), "runs", most_repeated(F.col("runs")).alias("most_repeated"), "collapsed")


ship_by_value(__name__)
