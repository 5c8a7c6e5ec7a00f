"""Grouping near-duplicate documents.

Texts are compared as sets of word shingles. Fast similarity sketching (Dahlgaard,
Knudsen, Thorup, 2017) fills a sketch in rounds: in the first ones every shingle
falls into one bin by hash, later ones offer all shingles to one bin each, so
that every bin fills, and two sketches agree in a bin with the probability of the
sets' similarity. Bands of bins that agree make two documents candidates; links
are then confirmed on the full sets.

Documents with equal sets are one throughout. Candidates are never written out
pair by pair: a group is cut into blocks, each task compares two blocks, and it
returns only as many links as it takes to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..operators.components import connected_components
from ..session import ship_by_value
from ..sources.workspace import Workspace
from .text_map import per_text

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
BLOCK = 256              # members of a group compared with one another in one step
SLOTS, PAGE = 1 << 26, 1 << 15      # bits of the filter before the text shuffle (8 MB at any input size), and of one row of it
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; of all words if there are fewer."""
    words = (text or "").encode().translate(FOLD).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(words):
        return hashes
    size = min(size, len(words))
    made = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        made = mix(made + np.uint64(k + 1)) + hashes[k:len(hashes) - size + k + 1]
    return np.unique(mix(made))


def sketch(items: np.ndarray) -> np.ndarray:
    """One value for each of ``BINS`` bins; ``items`` must not be empty."""
    bins = np.full(BINS, np.iinfo(np.uint64).max)
    for turn in range(2 * BINS):
        rolled = mix(items ^ mix(np.uint64([turn + 1])))
        value = (rolled & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        if turn < BINS:
            np.minimum.at(bins, ((rolled >> np.uint64(32)) % np.uint64(BINS)).astype(np.int64), value)
        else:
            bins[turn - BINS] = min(bins[turn - BINS], value.min())
        if int(bins.max()) >> 32 <= turn:       # all are full, and later turns only have larger values
            return bins
    return bins


def bands(items: np.ndarray) -> np.ndarray:
    """Hashes of the sketch's bands, each different from the same values in another band."""
    rows, made = sketch(items).reshape(BANDS, ROWS), np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        made = mix(made + np.uint64(1)) + rows[:, k]
    return mix(made).view(np.int64)


def connect(members: DataFrame, payload: str, prepare: Callable, linked: Callable) -> DataFrame:
    """Links (``a``, ``b``) that connect what belongs together within each ``grp``.

    ``members`` has ``grp``, ``id``, ``size`` (members of the group) and ``payload``.
    Groups are dealt into blocks of about ``BLOCK`` members by a hash of the id,
    and every pair of blocks meets in one cell. ``prepare`` makes from a cell's
    payloads what ``linked(prepared, i, j)`` compares, where ``i`` is one member and
    ``j`` an array of others; it returns which of them are linked.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id",
        (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"), payload)
    cells = cells.repartition("cell").sortWithinPartitions("cell", "id")

    def compare(ids: list, left: np.ndarray, right: np.ndarray, content: pa.Array) -> list[tuple]:
        ready, root, made = prepare(content), np.arange(len(ids)), []
        for i in range(len(ids)):
            across = left[i] & right[i + 1:] | right[i] & left[i + 1:]
            j = i + 1 + np.flatnonzero(across & (root[i + 1:] != root[i]))
            for k in j[linked(ready, i, j)] if len(j) else ():
                if root[k] != root[i]:
                    root[root == root[k]] = root[i]
                    made.append((ids[i], ids[k]))
        return made

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            cell = table["cell"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell)]
            whole = cuts if batch is None else cuts[:-1]          # the last cell may go on in the next batch
            ids, left, right = table["id"].to_pylist(), table["left"].to_numpy(), table["right"].to_numpy()
            content, made = table[payload].chunk(0), []
            for a, b in zip(whole, whole[1:]):
                if b - a > 1:
                    made += compare(ids[a:b], left[a:b], right[a:b], content.slice(a, b - a))
            rest = None if batch is None else table.slice(whole[-1])
            if made:
                a, b = zip(*made)
                yield pa.RecordBatch.from_arrays([pa.array(a, table["id"].type), pa.array(b, table["id"].type)], ["a", "b"])

    kind = members.schema["id"].dataType.simpleString()
    return cells.mapInArrow(run, f"a {kind}, b {kind}")


def likely_among(rows: DataFrame, key: str, ids: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the only column of ``ids``.

    No row with its key in ``ids`` is lost; a few others stay, so a join has to
    follow, but it shuffles far less. The filter has one bit for each hash slot.
    Its size is fixed: with many more ids than slots it lets nearly all rows pass.
    """
    def slot(column):
        return F.pmod(F.xxhash64(column), F.lit(slots))

    filled = ids.select(slot(ids.columns[0]).alias("slot")).groupBy(F.floor(F.col("slot") / PAGE).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits"))
    at = slot(key) % PAGE
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("page", F.floor(slot(key) / PAGE)).join(F.broadcast(filled), "page").where(
        F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def near_duplicates(documents: DataFrame, size: int = 5, similarity: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the least key reachable over links, itself included.

    Two documents are linked if their sets of ``size``-word shingles have a
    similarity (shared / all) of at least ``similarity`` per cent. One row for each
    row of ``documents``. Null and empty texts, and those without words, have no
    shingles and no links. Rows with a null key link with nothing unless their set
    equals that of a document with a key.
    """
    work = Workspace(documents.sparkSession, "near-dedup")

    def sketched(content):
        items = shingles(content, size)
        if not len(items):
            return 0, None, None
        return len(items), blake2b(items.tobytes(), digest_size=16).digest(), bands(items)

    rows = work.save(per_text(documents, sketched, "n_shingles long, set binary, bands array<long>", key, text)
                     .withColumnRenamed(key, "id"), "sketches")
    known = rows.where("set is not null and id is not null")
    first = work.save(known.groupBy("set").agg(F.min("id").alias("id")), "first")    # one document for each set
    sketches = known.join(first, ["set", "id"], "left_semi").dropDuplicates(["set"]).select("id", "bands")

    # Candidates: documents that agree in a band, if they agree in another one as well.
    # Half of each band's hash is enough for the second, and halves what is shuffled.
    halves = sketches.select("id", F.transform("bands", lambda b: F.shiftright(b, 32).cast("int")).alias("bands"))
    agreed = sketches.select("id", F.explode("bands").alias("grp"))
    shared = agreed.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    members = agreed.join(shared, "grp").join(halves, "id").select("grp", "id", "size", "bands")

    def matrix(content):
        return content.flatten().to_numpy(zero_copy_only=False).reshape(len(content), -1)

    candidates = work.save(connect(members, "bands", matrix, lambda m, i, j: (m[j] == m[i]).sum(1) > 1), "candidates")
    groups = work.save(connected_components(candidates), "groups")

    # Links: the same groups, compared on their full sets.
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    texts = likely_among(documents.select(F.col(key).alias("node"), F.col(text).alias("text")), "node",
                         groups.select("node"))
    members = texts.join(groups.join(sizes, "component"), "node").select(
        F.col("component").alias("grp"), F.col("node").alias("id"), "size", "text")

    def sets(content):
        return [set(shingles(t, size).tolist()) for t in content.to_pylist()]

    def similar(ready, i, j):
        own = ready[i]
        found = np.zeros(len(j), bool)
        for at, k in enumerate(j):
            other = ready[k]
            least = similarity * max(len(own), len(other))
            if 100 * min(len(own), len(other)) >= least:
                both = len(own & other)
                found[at] = 100 * both >= similarity * (len(own) + len(other) - both)
        return found

    links = work.save(connect(members, "text", sets, similar), "links")
    found = first.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").select(
        "set", F.coalesce("component", "id").alias("component"))
    return rows.join(found, "set", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


ship_by_value(__name__)
