"""Read files of JSON documents that may each span several lines.

A file holds objects one after another, with white space between them.  It is read in splits, and a task that
starts in the middle of a file cannot know how many brackets are open there.  So it counts from zero and cuts
its text wherever the count is back at its lowest value so far: if a document ends in the split, it ends at
such a cut.  The sums of all earlier splits then tell how many brackets were open at the start, and with that
which cuts are real.  A document within one split is complete at once; only parts at the edges of splits are
put together.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.sources.json_lines import read_raw_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A string, which cannot hold a line break, or one bracket.
TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"?|[{}\[\]]')
PARTS = "path string, _block long, arrived timestamp, line long, lines long, part long, start long, change long, closed boolean, text string"


class Split:
    """Cuts the lines of one split into parts, counting brackets from zero."""

    def __init__(self, path: str, block: int, arrived: datetime) -> None:
        self.place = {"path": path, "_block": block, "arrived": arrived}
        self.parts: list[dict] = []
        self.held: list[str] = []
        self.depth = self.lowest = self.start = self.count = self.begun = 0
        self.line, self.first = -1, None

    def read(self, text: str) -> None:
        """Add a line; parts end where brackets are closed down to the lowest depth so far."""
        self.line, self.begun, cut = self.line + 1, self.begun + 1, 0
        for token in TOKEN.finditer(text):
            if token[0] in "{[":
                self.depth += 1
            elif token[0] in "}]":
                self.depth -= 1
                if self.depth <= self.lowest:
                    self.lowest = self.depth
                    self._hold(text[cut : token.end()])
                    self.end_part(True)
                    cut = token.end()
        self._hold(text[cut:])

    def _hold(self, text: str) -> None:
        if text.strip():
            self.first = self.line if self.first is None else self.first
            self.held.append(text)

    def end_part(self, closed: bool) -> None:
        """`lines` counts the lines that began in the part, `change` the brackets it leaves open."""
        self.parts.append({
            **self.place, "line": self.line if self.first is None else self.first, "lines": self.begun, "part": self.count,
            "start": self.start, "change": self.depth - self.start, "closed": closed, "text": "\n".join(self.held),
        })
        self.start, self.first, self.held, self.count, self.begun = self.depth, None, [], self.count + 1, 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of every split, from its lines in order."""
    split, parts = None, []
    for batch in batches:
        numbers = [(c, pa.int64()) for c in ("line", "lines", "part", "start", "change")]
        fields = [batch.schema.field(c) for c in ("path", "_block", "arrived")]
        schema = pa.schema([*fields, *numbers, ("closed", pa.bool_()), ("text", pa.string())])
        for path, block, arrived, text in zip(*(batch.column(c).to_pylist() for c in ("path", "_block", "arrived", "text"))):
            if split is None or (path, block) != (split.place["path"], split.place["_block"]):
                if split is not None:
                    split.end_part(False)
                    parts += split.parts
                split = Split(path, block, arrived)
            split.read(text)
        parts, split.parts = parts + split.parts, []
        yield pa.RecordBatch.from_pylist(parts, schema=schema)
        parts = []
    if split is not None:
        split.end_part(False)
        yield pa.RecordBatch.from_pylist(split.parts, schema=schema)


def cut_documents(spark: SparkSession, path: str) -> DataFrame:
    """The parts of all files under ``path``, for :func:`join_documents`."""
    return read_raw_lines(spark, path).select("path", "_block", "arrived", "text").mapInArrow(_cut, PARTS)


def join_documents(parts: DataFrame) -> DataFrame:
    """One row per document: ``path``, ``line_no`` of its first line, ``arrived`` and ``text``.

    ``parts`` is read several times, so it should be stored. A document that its file does not finish comes as
    the text there is. Where a file closes more brackets than it opened, the rest of it is one document.
    """
    splits = parts.groupBy("path", "_block").agg(F.sum("change").alias("change"), F.sum("lines").alias("lines"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "_block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in ("change", "lines"))
    )
    placed = parts.join(splits, ["path", "_block"]).select(
        "path", "_block", "arrived", "part", (F.col("_lines") + F.col("line") + 1).alias("line_no"), "text",
        (F.col("_change") + F.col("start") == 0).alias("_opens"),
        (F.col("closed") & (F.col("_change") + F.col("start") + F.col("change") == 0)).alias("_ends"),
    )
    columns = ["path", "line_no", "arrived", "text"]
    whole = placed.where("_opens AND _ends").select(*columns)
    # A part behind the end of a document starts the next one.
    in_order = Window.partitionBy("path").orderBy("_block", "part")
    number = F.sum(F.col("_opens").cast("long")).over(in_order)
    edges = placed.where("NOT (_opens AND _ends) AND text <> ''").withColumn("_number", number)
    pieces = F.array_sort(F.collect_list(F.struct("_block", "part", "line_no", "text")))
    joined = edges.groupBy("path", "_number").agg(F.first("arrived").alias("arrived"), pieces.alias("_parts"))
    text = F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text")
    return whole.union(joined.select("path", F.col("_parts")[0]["line_no"].alias("line_no"), "arrived", text))
