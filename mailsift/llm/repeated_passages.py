"""Removing long passages that a corpus has more than once.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else. The strings are compared by suffix arrays, each over one shard of the text.
To keep shards apart without missing anything, every string is sent where its
anchor sends it: the piece of ``ANCHOR`` bytes in it with the least hash. Equal
strings have equal anchors, and strings whose anchor occurs once are unique, so
only text around repeated anchors is sorted at all. Documents with the same text
are one until the end.

Within a shard, Larsson-Sadakane refinement doubles the sorted depth in each
round and touches only suffixes that are still tied; Kasai's method then gives
the common prefixes of neighbours, for all stretches of text in step. A shard too
large for one array is cut, and the strings of its parts find each other by
binary search.

An anchor in a phrase that very many documents have can have more text around it
than one task can hold. The text around such a crowded anchor is dealt by its
content instead; what is left once is taken apart into its strings, which meet
by their digests, so no task gathers an anchor's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_by_value
from ..sources.workspace import Workspace
from .near_dedup import mix
from .text_map import per_text

LENGTH = 200
ANCHOR = 64
SEGMENT = 1 << 20        # string starts looked at together in a long document
SHARD = 4 << 20          # bytes in one suffix array


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the anchor, and first start, of each run of strings that share one anchor."""
    keys, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    places = length - ANCHOR + 1
    for at in range(0, len(data) - length + 1, SEGMENT):
        h = np.frombuffer(data[at:at + SEGMENT + length - 1], np.uint8).astype(np.uint64)
        size = 1
        while size < ANCHOR:                                    # hashes of 2, 4, ... bytes
            h = mix(h[:-size]) * np.uint64(3) + h[size:]
            size *= 2
        h = mix(h)
        least, size = (h & ~np.uint64(0xFFFFFF)) | np.arange(len(h), dtype=np.uint64), 1
        values = least
        while size * 2 <= places:                               # least of 2, 4, ... neighbours
            values, size = np.minimum(values[:-size], values[size:]), size * 2
        count = len(least) - places + 1
        values = np.minimum(values[:count], values[places - size:places - size + count])
        chosen = (values & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        keys.append(h[chosen[first]])
        starts.append(first + at)
    return np.concatenate(keys), np.concatenate(starts)


def suffix_array(text: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes.

    ``text`` holds stretches of at most ``depth`` symbols above 0, each closed by a 0
    at the place that ``ends`` gives for every position; a suffix stops there.
    Equal suffixes stand in the order of their positions.
    """
    n, packed, open_ = len(text), text.astype(np.int64), text > 0
    for k in range(1, 7):
        after = np.zeros(n, np.int64)
        after[:-k] = text[k:]
        after *= open_
        open_ &= after > 0
        packed = packed << 9 | after
    order = np.argsort(packed)
    rank, sorted_to = np.empty(n, np.int64), 7

    def settle(slots: np.ndarray, members: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Place sorted members; returns the slots of those still tied."""
        new = np.r_[True, keys[1:] != keys[:-1]]
        order[slots] = members
        rank[members] = slots[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        return slots[~(new & np.r_[new[1:], True])]

    tied = settle(np.arange(n), order.copy(), packed[order])
    while len(tied) and sorted_to < depth:
        members = order[tied]
        keys = rank[members] * n + rank[np.minimum(members + sorted_to, ends[members])]
        by = np.argsort(keys)
        tied, sorted_to = settle(tied, members[by], keys[by]), 2 * sorted_to
    order[tied] = np.sort(rank[order[tied]] * n + order[tied]) % n
    return order


def common_prefixes(text: np.ndarray, first: np.ndarray, ends: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each slot of a suffix array, symbols shared with the suffix before it, up to ``most``.

    Kasai's method: the suffix one place further on shares at least one symbol
    less. The stretches that begin at ``first`` are followed in step.
    """
    slot = np.empty(len(order), np.int64)
    slot[order] = np.arange(len(order))
    shared, at, have = np.zeros(len(order) + 1, np.int16), first.copy(), np.zeros(len(first), np.int64)
    while len(at):
        here = slot[at]
        other = order[here - 1]
        have[here == 0] = most
        more = np.flatnonzero(have < most)
        while len(more):
            a, b = text[at[more] + have[more]], text[np.minimum(other[more] + have[more], ends[other[more]])]
            more = more[(a == b) & (a > 0)]
            have[more] += 1
            more = more[have[more] < most]
        have[here == 0] = 0
        shared[here] = have
        at, have = at + 1, np.maximum(have - 1, 0)
        going = text[at] > 0
        at, have = at[going], have[going]
    return shared


class Shard:
    """Several different pieces of text, and which of their strings of ``length`` bytes occur twice."""

    def __init__(self, pieces: list[bytes], length: int = LENGTH):
        sizes = np.array([len(p) for p in pieces])
        close = np.cumsum(sizes + 1) - 1
        ends, self.first, self.counts = np.repeat(close, sizes + 1), close - sizes, sizes - length + 1
        self.text = np.zeros(len(ends), np.uint16)
        self.text[np.arange(len(ends)) != ends] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint16) + 1
        order = suffix_array(self.text, ends, int(sizes.max()))
        shared = common_prefixes(self.text, self.first, ends, order, length)
        self.twice, self.length = np.zeros(len(ends), bool), length
        self.twice[order] = (shared[:-1] >= length) | (shared[1:] >= length)
        self.sorted = order[order + length <= ends[order]]         # whole strings only

    def flags(self) -> list[np.ndarray]:
        return [self.twice[a:a + n] for a, n in zip(self.first, self.counts)]

    def merge(self, other: Shard) -> None:
        """Mark strings that both shards have, found by binary search in the other's suffix array."""
        own = self.sorted
        low, high = np.zeros(len(own), np.int64), np.full(len(own), len(other.sorted))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = self._compare(own[open_], other, other.sorted[middle]) > 0
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        inside = np.flatnonzero(low < len(other.sorted))
        equal = inside[self._compare(own[inside], other, other.sorted[low[inside]]) == 0]
        self.twice[own[equal]] = True
        other.twice[other.sorted[low[equal]]] = True               # its equals there are marked already

    def _compare(self, own: np.ndarray, other: Shard, theirs: np.ndarray) -> np.ndarray:
        """Sign of own string less theirs."""
        sign, open_ = np.zeros(len(own), np.int32), np.arange(len(own))
        for k in range(self.length):
            sign[open_] = self.text[own[open_] + k].astype(np.int32) - other.text[theirs[open_] + k]
            open_ = open_[sign[open_] == 0]
            if not len(open_):
                break
        return sign


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of each run of True."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def compare_pieces(batches: Iterator[pa.RecordBatch], length: int, most: int = SHARD) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts (``row``, ``first``, ``last``) among pieces sorted by anchor and content.

    Pieces with equal content lie side by side: they are reported as they come and
    compared with others once. Anchors are gathered into shards of ``most`` bytes;
    one with more than that is cut, and its shards are merged.
    """
    made: list[tuple[int, int, int]] = []
    pieces: list[bytes] = []
    users: list[tuple[int, int]] = []
    parts: list[tuple[Shard, list[tuple[int, int]]]] = []
    held, last, again = 0, (None, None), False

    def cut():
        nonlocal held
        if pieces:
            parts.append((Shard(pieces, length), users.copy()))
        pieces.clear()
        users.clear()
        held = 0

    def close():
        cut()
        for i, (shard, _) in enumerate(parts):
            for other, _ in parts[:i]:
                shard.merge(other)
        for shard, owners in parts:
            for (row, start), flags in zip(owners, shard.flags()):
                made.extend((row, start + a, start + b) for a, b in runs(flags))
        parts.clear()

    def flush():
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*made)], ["row", "first", "last"])
            made.clear()

    for batch in batches:
        for anchor, piece, row, start in zip(*(c.to_pylist() for c in batch.columns)):
            whole = len(piece) - length
            if (anchor, piece) == last:
                if not again:
                    made.append((*users[-1], users[-1][1] + whole))
                made.append((row, start, start + whole))
                again = True
                continue
            if held >= most:
                cut() if anchor == last[0] else close()
            elif parts and anchor != last[0]:
                close()
            pieces.append(piece)
            users.append((row, start))
            held, last, again = held + len(piece), (anchor, piece), False
        yield from flush()
    close()
    yield from flush()


SPANS = pa.schema([("row", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("string", pa.binary())])


def take_apart(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Strings of pieces sorted by anchor and content, each with its digest, to be compared elsewhere.

    Of pieces with equal content only the first is taken apart; all are reported as
    repeated, without a digest. Nothing but the last piece is held.
    """
    last, owner, made = None, None, []

    def flush():
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), SPANS)], schema=SPANS)
            made.clear()

    for batch in batches:
        for anchor, piece, row, start in zip(*(c.to_pylist() for c in batch.columns)):
            whole = len(piece) - length
            if (anchor, piece) == last:
                made += [(*owner, owner[1] + whole, None), (row, start, start + whole, None)]
            else:
                last, owner = (anchor, piece), (row, start)
                made += [(row, start + i, start + i, blake2b(piece[i:i + length], digest_size=16).digest())
                         for i in range(whole + 1)]
            if len(made) >= 10_000:
                yield from flush()
        yield from flush()


def compare_or_take_apart(batches: Iterator[pa.RecordBatch], length: int, most: int) -> Iterator[pa.RecordBatch]:
    """``compare_pieces``, then ``take_apart`` for the pieces of crowded anchors (last column), which come last."""
    batches, rest = iter(batches), []

    def ordinary():
        for batch in batches:
            n = batch.num_rows - (pc.sum(batch.column(4)).as_py() or 0)
            if n:
                yield batch.slice(0, n).select([0, 1, 2, 3])
            if n < batch.num_rows:
                rest.append(batch.slice(n))
                return

    for made in compare_pieces(ordinary(), length, most):
        yield pa.RecordBatch.from_arrays([*made.columns, pa.nulls(made.num_rows, pa.binary())], schema=SPANS)
    yield from take_apart((b.select([0, 1, 2, 3]) for b in chain(rest, batches)), length)


def equal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``string``, those without one and those that have it in common with a neighbour."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:           # what is reported twice does no harm
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        strings, last = batch.column(3), batch.slice(batch.num_rows - 1)
        same = pc.fill_null(pc.equal(strings[1:], strings[:-1]), False).to_numpy(zero_copy_only=False)
        wanted = np.r_[False, same] | np.r_[same, False] | strings.is_null().to_numpy(zero_copy_only=False)
        yield batch.select([0, 1, 2]).filter(pa.array(wanted, pa.bool_()))


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                      most: int = SHARD) -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` (maximal byte spans: start, end) and ``kept`` (the bytes left).

    Each string of ``length`` bytes (``ANCHOR`` at least) that starts in two places of
    the corpus is removed from both. One row for each row of ``documents``. Null texts
    count as empty. A repeated row is a copy like any other. An anchor is crowded if
    the text around it can have more than ``most`` bytes.
    """
    work = Workspace(documents.sparkSession, "repeated-passages")
    content = F.coalesce(F.col(text), F.lit(""))
    documents = documents.select(F.col(key).alias("id"), F.unhex(F.md5(content)).alias("body"), content.alias("text"))

    def placed(content, body):
        keys, starts = anchors(content.encode(), length)
        return body, len(content.encode()), keys.view(np.int64), starts.astype(np.int32)

    found = per_text(documents, placed, "body binary, bytes long, anchors array<long>, starts array<int>", "id",
                     more=("body",))
    found = work.save(found.withColumn("row", F.monotonically_increasing_id()), "anchors")
    bodies = work.save(found.groupBy("body").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "bodies")

    # Anchors that more than one place has, in one document of each text.
    places = found.join(bodies.select("row"), "row", "left_semi").select("row", F.explode(F.arrays_zip(
        "anchors", "starts", F.concat(F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))),
                                      F.array((F.col("bytes") - length + 1).cast("int"))).alias("next"))).alias("p")).select(
        "row", F.col("p.anchors").alias("anchor"), F.col("p.starts").alias("start"), F.col("p.next").alias("next"))
    repeated = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", (F.col("n") * (2 * length - ANCHOR) > most).alias("crowded"))
    wanted = places.join(repeated, "anchor").groupBy("row").agg(F.collect_list(
        F.struct("anchor", "start", "next", "crowded")).alias("at"))
    wanted = wanted.join(found.select("row", "id", "body"), "row")
    wanted = wanted.select("row", "at", F.col("id").alias("owner"), "body")
    # Texts are shuffled by their digest once, for this join and for the last one.
    texts = documents.join(wanted.hint("shuffle_hash"), "body").select(
        "row", "text", "at", F.col("id").eqNullSafe(F.col("owner")).alias("own"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in np.flatnonzero(batch.column(3).to_numpy(zero_copy_only=False)).tolist():    # one copy of each text
                row, data = batch.column(0)[n].as_py(), batch.column(1)[n].as_py().encode()
                at = batch.column(2)[n].values.flatten()
                anchor, start, after = (c.to_numpy() for c in at[:3])
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor), pa.array([data[a:b + length - 1] for a, b in zip(start.tolist(), after.tolist())]),
                    pa.array(np.full(len(anchor), row)), pa.array(start.astype(np.int64)), at[3]],
                    ["anchor", "piece", "row", "start", "crowded"])

    pieces = texts.mapInArrow(cut, "anchor long, piece binary, row long, start long, crowded boolean")
    pieces = pieces.repartition(F.when(F.col("crowded"), F.xxhash64("piece")).otherwise(F.col("anchor")))
    spans = pieces.sortWithinPartitions("crowded", "anchor", "piece").mapInArrow(
        lambda batches: compare_or_take_apart(batches, length, most), "row long, first long, last long, string binary")
    spans = spans.repartition(F.when(F.col("string").isNull(), F.col("row")).otherwise(F.xxhash64("string")))
    spans = spans.sortWithinPartitions("string").mapInArrow(equal_strings, "row long, first long, last long")
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    marks = bodies.join(spans, "row", "left").select("body", "copies", "spans").hint("shuffle_hash")

    def kept(content, copies, spans):
        data = content.encode()
        if copies > 1 and len(data) >= length:
            return len(data), [{"start": 0, "end": len(data)}], b""
        removed, left, at = [], [], 0
        for first, last in sorted((s["first"], s["last"] + length) for s in spans or ()):
            if removed and first <= removed[-1][1]:
                removed[-1] = removed[-1][0], max(removed[-1][1], last)
            else:
                removed.append((first, last))
        for first, last in removed:
            left.append(data[at:first])
            at = last
        return len(data), [{"start": a, "end": b} for a, b in removed], b"".join([*left, data[at:]])

    return per_text(documents.join(marks, "body"), kept,
                    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary", "id",
                    more=("copies", "spans")).withColumnRenamed("id", key)


ship_by_value(__name__)
