"""Packing tokenised documents into sequences of bounded length by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are placed from longest to shortest, each into the open sequence where the weighted
norm of what stays free is smallest, among those that keep every capacity. Each task packs chunks of
pieces on its own; a chunk leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.corpus import read_table, staged
from keyshelf.llm.tokens import TokenBytes

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; capacities are tokens, documents and cost."""
    full, scale = np.array(capacity, dtype=float), np.array(weights) / np.square(capacity)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free, names = np.empty((3, max(len(lengths), 1))), np.empty(max(len(lengths), 1), dtype=np.int64)
    open_bins, made = 0, 0
    order = np.argsort(-lengths, kind="stable")
    least = np.array([lengths.min(initial=1), 1, lengths.min(initial=1) ** 2], dtype=float)
    for piece in order:
        need = np.array([lengths[piece], 1, float(lengths[piece]) ** 2])
        left = free[:, :open_bins] - need[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            at = fits[np.argmin(scale @ np.square(left[:, fits]))]
        else:
            at, open_bins = open_bins, open_bins + 1
            free[:, at], names[at], made = full, made, made + 1
        bins[piece], offsets[piece] = names[at], full[0] - free[0, at]
        free[:, at] -= need
        if (free[:, at] < least).any():
            open_bins -= 1
            free[:, at], names[at] = free[:, open_bins], names[open_bins]
    return bins, offsets


def _cut(tokenizer: str, limit: int, end_id: int) -> Callable:
    """Tokenise texts and cut each into pieces of at most `limit` tokens; only the first is shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenBytes(tokenizer)
        ending = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("body")):
                data = ids.encode(text.as_py()) + ending
                count = len(data) // 4
                cuts = [0, *range((count - 1) % limit + 1, count + 1, limit)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, k, a, b - a, zlib.crc32(memoryview(data)[4 * a : 4 * b])))
            yield _batch(list(zip(*rows)) or [()] * 5)

    return run


def _batch(columns: list, names: tuple = ("id", "piece", "start", "length", "ids_crc32")) -> pa.RecordBatch:
    types = [pa.int32() if n == "piece" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _pack(capacity: tuple, weights: tuple, chunk: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held, count = TaskContext.get().partitionId() << 40, [], 0

        def packed() -> pa.RecordBatch:
            nonlocal base, held, count
            table = pa.Table.from_batches(held).combine_chunks()
            bins, offsets = best_fit(table["length"].to_numpy(), capacity, weights)
            table = table.append_column("sequence_id", pa.array(bins + base)).append_column("offset", pa.array(offsets))
            base, held, count = base + int(bins.max()) + 1, [], 0
            return table.to_batches()[0]

        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                held.append(batch.slice(at, chunk))
                count += held[-1].num_rows
                if count >= chunk:
                    yield packed()
        if count:
            yield packed()

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
    max_documents: int = 1024, max_cost: float | None = None, weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
    chunk: int = 50_000,
) -> DataFrame:
    """One row per piece: PLACED, with `sequence_id` and its `offset` in that sequence.

    `tokenizer` is the path of a vocabulary file on every executor. Each document ends with `end_id`,
    so an empty or null text is one token. Repeated rows are packed as documents of their own.
    `max_cost` defaults to the cost of one full piece, which no sequence can exceed.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    bodies = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("body"))
    pieces = staged(bodies.mapInArrow(_cut(tokenizer, limit, end_id), PIECES), "pieces")
    capacity = (limit, max_documents, max_cost or float(limit) ** 2)
    tasks = max(1, pieces.count() // chunk)
    return pieces.repartition(tasks).mapInArrow(_pack(capacity, weights, chunk), PLACED)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return packed.withColumnRenamed("id", "doc_id")
