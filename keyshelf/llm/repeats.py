"""Repeated byte strings across a corpus, found by distributed prefix doubling.

A string of `LENGTH` bytes that occurs twice is removed from its later places. Ranking every position
of a corpus is too much, so positions are sampled by content: of the 64 strings of 37 bytes in any
window of 100, the one with the smallest hash is its anchor, and equal windows have equal anchors.
Hashes of 37 bytes are themselves built by doubling, from pairs of hashes at offsets 1, 2, 4 and on.

Spark then sorts (rank, position) pairs in rounds. Each round ranks longer strings around the anchors:
37, 85, 97 and at last 100 bytes. A position drops out when its string is unique, or when all windows
it stands for are known to repeat an earlier place. Ranks are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.corpus import neighbours, read_table, remove_staged, staged
from keyshelf.llm.shingles import buffer_of, mix

LENGTH, SPREAD = 100, 64
CORE = LENGTH - SPREAD + 1
AROUND = SPREAD - 1 + LENGTH
STEPS = (16, 4, 1)
CHUNK, BLOCK = 1 << 21, 1 << 14
PLACE_BITS = np.uint64(22)
WEIGHTS = mix(np.arange(AROUND, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(501))
# An odd multiplier and its inverse modulo 2 to the 64th.
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
NODES = "core long, hull long, id long, at long, low int"


def core_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the CORE bytes from each position, by doubling; CORE is 32 + 4 + 1."""
    hashes, by_width = BYTES[data], {1: BYTES[data]}
    for width in (1, 2, 4, 8, 16):
        hashes = hashes[:-width] * np.uint64(pow(int(STEP), width, 1 << 64)) + hashes[width:]
        by_width[2 * width] = hashes
    last = len(data) - CORE + 1
    return mix(by_width[32][:last] * np.uint64(3) + by_width[4][32 : 32 + last] * np.uint64(5) + by_width[1][36 : 36 + last])


def anchors(data: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions of the windows that start where `fits` says so, and the hashes of their cores.

    Short blocks keep the arrays in the processor's cache.
    """
    places, cores = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        hashes = core_hashes(data[begin : begin + BLOCK + LENGTH - 1])
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < SPREAD:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        chosen = least[fits[begin : begin + len(least)]] & np.uint64((1 << int(PLACE_BITS)) - 1)
        # The anchors of successive windows never step back.
        chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])[: len(chosen)]].astype(np.int64)
        places.append(chosen + begin)
        cores.append(hashes[chosen])
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(cores)[first]


def hull_hashes(data: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of all bytes that windows around each position can cover inside of its document."""
    low, high = np.maximum(at - SPREAD + 1, first), np.minimum(at + LENGTH, end)
    sums = np.append(np.uint64(0), np.cumsum(BYTES[data] * powers(STEP)[: len(data)], dtype=np.uint64))
    same = (sums[high] - sums[low]) * powers(BACK)[low]
    return mix(same ^ mix(((at - low) * 1000 + high - at).astype(np.uint64)))


@cache
def powers(base: np.uint64) -> np.ndarray:
    """The powers of a number from 0 on, modulo 2 to the 64th."""
    return np.cumprod(np.append(np.uint64(1), np.full(CHUNK + 3 * AROUND, base)), dtype=np.uint64)


def surroundings(data: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes around each position plus 1, one row each; 0 outside of the position's document."""
    place = at[:, None] + np.arange(1 - SPREAD, LENGTH)
    inside = (place >= first[:, None]) & (place < end[:, None])
    return np.where(inside, data[np.clip(place, 0, len(data) - 1)].astype(np.uint16) + 1, 0).astype(np.uint16)


def node_hashes(around: np.ndarray, low: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what the windows starting `low` to `low + size - 1` bytes before the anchor share, and
    of all they cover."""
    def part(a: int, b: int) -> np.ndarray:
        return mix((around[:, a:b] * WEIGHTS[a:b]).sum(axis=1, dtype=np.uint64) + np.uint64(low * 1000 + size))

    start, last = SPREAD - low - size, SPREAD - 1 - low
    return part(last, start + LENGTH), part(start, last + LENGTH)


def _first_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of whole texts; `repeat` is 0, or 1 for the first and 2 for a later place of a core that
    repeats in the same chunk of text."""
    for batch in batches:
        data, starts = buffer_of(batch.column("body"))
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for begin in range(0, len(data), CHUNK):
            # Some bytes more on both sides hold the surroundings of the chunk's anchors.
            left, stop = max(0, begin - SPREAD), min(len(data), begin + CHUNK + AROUND)
            a, b = np.searchsorted(starts, [begin, stop - 1], side="right")
            ends = np.repeat(starts[a : b + 1], np.diff(np.clip(starts[a - 1 : b + 1], begin, stop)))
            at, core = anchors(data[begin:stop], ends - np.arange(begin, stop) >= LENGTH)
            if not len(at):
                continue
            at += begin
            owner = np.searchsorted(starts, at, side="right") - 1
            near = data[left : stop + LENGTH]
            inside = (np.clip(edge - left, 0, len(near)) for edge in (starts[owner], starts[owner + 1]))
            hull = hull_hashes(near, at - left, *inside)
            order = np.argsort(core, kind="stable")
            again = np.append(False, core[order][1:] == core[order][:-1])
            repeat = np.where(again, 2, np.append(again[1:], False)).astype(np.int8)
            at, owner = at[order], owner[order]
            rows = [core[order].view(np.int64), hull[order].view(np.int64), ids[owner], at - starts[owner], repeat]
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows)], ["core", "hull", "id", "at", "repeat"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows that are known to repeat, or whose core another row has."""
    for batch, before, behind in neighbours((b, b.column("core").to_numpy()) for b in batches):
        kept = batch.filter(pa.array(before | behind | (batch.column("repeat").to_numpy() > 0)))
        columns = [kept.column(c) for c in ("core", "hull", "id", "at")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.zeros(len(kept), np.int32))], ["core", "hull", "id", "at", "low"])


def decided(nodes: DataFrame, name: str) -> DataFrame:
    """One round: (`id`, `at`, `low`, `covered`) of the nodes that count or go on.

    Of nodes with one hull, all but the first are covered: their windows stand earlier. A first node
    goes on to longer strings where its core has several hulls; otherwise it drops out, since none of
    its windows repeats elsewhere.
    """
    place = F.struct("id", "at")
    firsts = nodes.groupBy("core", "hull").agg(F.min(place).alias("first"))
    cores = firsts.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1")
    kept = nodes.join(firsts, ["core", "hull"]).withColumn("covered", place != F.col("first"))
    covered = kept.where("covered").select("id", "at", "low", "covered")
    going_on = kept.where("not covered").join(cores, "core", "left_semi").select("id", "at", "low", "covered")
    return staged(covered.union(going_on), name)


def _surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around every listed position of a text."""
    for batch in batches:
        for doc, body, places in zip(batch.column("id"), batch.column("body"), batch.column("places")):
            data = np.frombuffer(body.as_py().encode(), dtype=np.uint8)
            at = np.array(places.as_py(), dtype=np.int64)
            for k in range(0, len(at), 20_000):
                part = at[k : k + 20_000]
                around = surroundings(data, part, np.zeros(len(part), np.int64), np.full(len(part), len(data)))
                rows = [r.tobytes() for r in around]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(part), pa.int64()), pa.array(part), pa.array(rows, pa.binary())], ["id", "at", "around"]
                )


def _divide(size: int, step: int) -> Callable:
    """Split nodes of `size` windows into nodes of `step` windows, and hash those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            around = np.frombuffer(b"".join(batch.column("around").to_pylist()), dtype=np.uint16).reshape(-1, AROUND)
            lows = batch.column("low").to_numpy()
            for low in np.unique(lows):
                mine = lows == low
                some, rows = batch.filter(pa.array(mine)), around[mine]
                for child in range(low, low + size, step):
                    start, last = SPREAD - child - step, SPREAD - 1 - child
                    real = (rows[:, last] > 0) & (rows[:, start + LENGTH - 1] > 0)
                    core, hull = (h[real].view(np.int64) for h in node_hashes(rows, child, step))
                    kept = some.filter(pa.array(real))
                    columns = [pa.array(core), pa.array(hull), kept.column("id"), kept.column("at")]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(core), child, np.int32))], ["core", "hull", "id", "at", "low"])

    return run


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(`id`, `start`, `stop`): runs of window starts whose windows all stand earlier in the corpus.

    `texts` has a long `id` and a string `body` without nulls. Earlier means a smaller id, or an
    earlier start in the same text.
    """
    ranked = texts.mapInArrow(_first_ranks, "core long, hull long, id long, at long, repeat byte")
    # One row of a core that repeats within a task speaks for it; the others need no comparison, so a
    # core that half the corpus has does not gather in one task.
    meeting = F.when(F.col("repeat") == 2, F.xxhash64("hull", "id", "at")).otherwise(F.col("core"))
    nodes = ranked.repartition(meeting).sortWithinPartitions("core").mapInArrow(_repeated, NODES)
    size, found, around, spent, surrounding = SPREAD, [], None, [], []
    nodes = staged(nodes, "repeats-first", spent)
    for step in (*STEPS, 0):
        known = decided(nodes, f"repeats-known-{size}")
        remove_staged(texts.sparkSession, spent)
        last = F.col("at") - F.col("low")
        found.append(known.where("covered").select("id", (last - size + 1).alias("start"), last.alias("stop")))
        if not step:
            break
        left = known.where("not covered").select("id", "at", "low")
        if around is None:
            places = left.groupBy("id").agg(F.collect_list("at").alias("places"))
            around = staged(texts.join(places, "id").mapInArrow(_surround, "id long, at long, around binary"), "repeats-around", surrounding)
        nodes = staged(left.join(around, ["id", "at"]).mapInArrow(_divide(size, step), NODES), f"repeats-{step}", spent)
        size = step
    remove_staged(texts.sparkSession, surrounding)
    return reduce(DataFrame.union, found)


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching byte runs joined, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, body, starts, stops in zip(*(batch.column(c) for c in ("id", "body", "starts", "stops"))):
            data, spans = body.as_py().encode(), []
            if starts.is_valid and len(data) >= LENGTH:
                low = np.clip(np.array(starts.as_py()), 0, len(data) - LENGTH)
                high = np.clip(np.array(stops.as_py()), 0, len(data) - LENGTH) + LENGTH
                spans = list(zip(*(x.tolist() for x in merged(low, high))))
            edges = [0, *(e for span in spans for e in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc.as_py(), len(data), len(data) - len(kept), [{"start": a, "stop": b} for a, b in spans], kept))
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        types = (pa.int64(), pa.int64(), pa.int64(), span, pa.binary())
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "n_bytes", "n_removed", "spans", "kept"])


def _placed(texts: DataFrame) -> DataFrame:
    """Rows with `doc` and `body`, and an `id` of their own that is in the order of `doc`."""
    if texts.groupBy("doc").count().where("doc IS NULL OR count > 1").isEmpty():
        return texts.withColumn("id", F.col("doc"))
    # Equal rows are spread by a seeded draw, so that many of them don't meet in one task.
    order = ["doc", "hash", "draw"]
    rows = texts.withColumn("hash", F.xxhash64("body")).withColumn("draw", F.rand(7))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(rows.select("doc", "body", F.monotonically_increasing_id().alias("id")), "repeats-rows")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id`, `n_bytes`, `n_removed`, `spans`, `kept`) per document, `kept` being the bytes that stay.

    A byte goes when a 100-byte string around it also starts earlier. A cut can fall inside a character,
    so `kept` is binary. Null texts are empty. Every row is a document of its own: null ids come first,
    and rows that repeat an id are in the order of a hash of their text.
    """
    texts = _placed(docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body")))
    runs = repeated_windows(texts.select("id", "body")).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    return texts.join(runs, "id", "left").select(F.col("doc").alias("id"), "body", "starts", "stops").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"
    )


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier in the corpus."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
