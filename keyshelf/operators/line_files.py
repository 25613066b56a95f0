"""Writing ordered lines into a given number of text files.

One task writes each file, however large the table is.  So all other work on the lines is done before, by many
tasks, and the lines reach the writing task in order and in compressed blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COL = "_file"
BLOCK_LINES = 4000


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring lines of one file as one compressed text."""
    codec, number = pa.Codec("zstd", compression_level=7), 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_LINES):
            some = pa.Table.from_batches([batch.slice(start, BLOCK_LINES)])
            part = some["_part"][0].as_py()
            for file in sorted(set(some[FILE_COL].to_pylist())):
                lines = some.filter(pa.compute.equal(some[FILE_COL], file))["value"].to_pylist()
                text = "\n".join(lines).encode()
                row = {FILE_COL: file, "_part": part, "_block": number, "_size": len(text), "_text": codec.compress(text, asbytes=True)}
                types = [(FILE_COL, pa.int32()), ("_part", pa.int32()), ("_block", pa.int64()), ("_size", pa.int64()), ("_text", pa.binary())]
                yield pa.RecordBatch.from_pylist([row], pa.schema(types))
                number += 1


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for size, text in zip(batch.column("_size"), batch.column("_text")):
            lines = codec.decompress(text.as_buffer(), size.as_py(), asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([lines.decode()])], ["value"])


def write_line_files(lines: DataFrame, files: int, sink: str) -> None:
    """Write ``value`` of each row as a line of the file that ``_file`` numbers, from 0.

    Lines keep the order that they have: by partition, then by row.
    """
    numbered = lines.select(FILE_COL, F.spark_partition_id().alias("_part"), "value")
    blocks = numbered.mapInArrow(_packed, f"{FILE_COL} int, _part int, _block long, _size long, _text binary")
    ordered = blocks.repartitionById(files, F.col(FILE_COL)).sortWithinPartitions("_part", "_block")
    # A block is written as it is: its lines are already parted by line ends.
    ordered.select("_size", "_text").mapInArrow(_unpacked, "value string").write.mode("errorifexists").text(sink)
