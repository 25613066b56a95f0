"""Piece ids of whole texts under a sentencepiece model, and texts from piece ids.

The model writes a space as the marker `▁`. When no piece holds a marker behind another character,
merges never leave a marked word: a run of markers and what follows up to the next marker. Each task
then keeps a table of distinct marked words, has the library segment each word once, and joins the ids
back by position. A model with pieces that cross words, or one that changes white space, segments whole
texts instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyshelf.llm.corpus import read_table

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
SPACED = "  a  b "
# Bytes of text whose ids are built at once.
SLICE = 8 << 20


class PieceTable(dict):
    """Maps a marked word, without its first marker, to its ids as 32-bit integers."""

    def __init__(self, path: str, held: int = 500_000) -> None:
        super().__init__()
        self.model, self.held = SentencePieceProcessor(model_file=path), held
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.by_word = not crossing and self.model.decode(self.model.encode(SPACED)) == SPACED
        self.mark = self._bytes([self.model.piece_to_id(MARK)])

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.array(ids, dtype=np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Segment the words that the table does not hold yet; a full table starts anew."""
        if len(self) > self.held:
            self.clear()
        new = [word for word in words if word not in self]
        self.update(zip(new, map(self._bytes, self.model.encode(new, num_threads=1))))
        # The library puts a marker before every text but an empty one.
        self[""] = self.mark

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [self._bytes(ids) for ids in self.model.encode(texts, num_threads=1)]
        marked = [[w[1:] for w in MARKED_WORD.findall(MARK + t.replace(" ", MARK))] if t else [] for t in texts]
        self.learn(set().union(*marked))
        return [b"".join(map(self.__getitem__, words)) for words in marked]


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows that hold at most SLICE together, or one row."""
    start, held = 0, 0
    for at, size in enumerate(sizes.tolist()):
        if at > start and held + size > SLICE:
            yield start, at
            start, held = at, 0
        held += size
    if len(sizes):
        yield start, len(sizes)


def _encode(model: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model)
        for batch in batches:
            for a, b in _slices(pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)):
                ids = table.encode(batch.column("text").slice(a, b - a).to_pylist())
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), lists], ["id", "ids"])

    return run


def _decode(model: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_file=model)
        for batch in batches:
            lengths = pa.compute.fill_null(pa.compute.list_value_length(batch.column("ids")), 0)
            for a, b in _slices(4 * lengths.to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                texts = [processor.decode(ids) if ids else "" for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return run


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id`, `ids`) of every row: the piece ids of its whole text, without begin or end ids.

    `model` is the path of a model file on every executor. A null or empty text has an empty list.
    Repeated rows each give a row, and other columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"))
    return texts.mapInArrow(_encode(model), "id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """(`id`, `ids`, `text`) of rows with `id` and `ids`; null or empty ids give an empty text."""
    return encoded.select("id", "ids").mapInArrow(_decode(model), "id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text that they give back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_texts(encode_texts(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
