"""Exact duplicates of whole texts, owned by the terminal nodes of compressed radix tries.

Every text belongs to the subtree of its byte length and content hash. Each scan task first inserts
its own texts into a trie, so a text that a third of the corpus repeats leaves a task as one row.
The distinct texts are then partitioned and sorted by length and hash, and the next task holds one
subtree at a time: a finished subtree is written out before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.corpus import numbered, read_table

OWNERS = "n_bytes long, digest string, text binary, keep_id long, keep_number long, group_size long"


class Node:
    """A trie node: the bytes on the edge to it, its children by first byte, and what it owns."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.value = label, {}, None


class RadixTrie:
    """A compressed trie over byte strings."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def terminal(self, key: bytes) -> Node:
        """The node that ends exactly at `key`, made where it is missing."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                return child
            if not key.startswith(child.label, at):
                child = self._split(node, child, shared_prefix(child.label, key[at:]))
            node, at = child, at + len(child.label)
        return node

    @staticmethod
    def _split(parent: Node, child: Node, length: int) -> Node:
        middle = Node(child.label[:length])
        parent.children[middle.label[0]] = middle
        child.label = child.label[length:]
        middle.children[child.label[0]] = child
        return middle

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Every stored key with its value."""
        stack = [(self.root, b"")]
        while stack:
            node, prefix = stack.pop()
            key = prefix + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend((c, key) for c in node.children.values())


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _own(by_subtree: bool, largest: bool, held_bytes: int) -> Callable:
    """Insert rows of OWNERS into tries and return one row per distinct text of each trie."""

    def better(one: tuple, two: tuple) -> tuple:
        """Of two (id, row number), the one that stays: null ids last, equal ids by the lower number."""
        if one[0] == two[0]:
            return min(one, two, key=lambda x: x[1])
        if one[0] is None or two[0] is None:
            return two if one[0] is None else one
        return max(one, two) if largest else min(one, two)

    def flush(tries: dict) -> pa.RecordBatch:
        rows = [(*subtree, text, *keep, size) for subtree, trie in tries.items() for text, (keep, size) in trie.items()]
        if by_subtree and len(rows) > len(tries):
            raise ValueError("two different texts share their length and SHA-256 digest")
        types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*rows)) or [()] * len(types)
        names = ("n_bytes", "digest", "text", "keep_id", "keep_number", "group_size")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[tuple[int, str], RadixTrie] = {}
        held = 0
        for batch in batches:
            columns = [batch.column(i) for i in range(6)]
            for n, digest, text, keep, number, size in zip(*columns):
                subtree, text = (n.as_py(), digest.as_py()), text.as_py()
                if subtree not in tries and held > held_bytes:
                    yield flush(tries)
                    tries, held = {}, 0
                node = tries.setdefault(subtree, RadixTrie()).terminal(text)
                if node.value is None:
                    node.value, held = ((keep.as_py(), number.as_py()), size.as_py()), held + len(text) + 500
                else:
                    node.value = (better(node.value[0], (keep.as_py(), number.as_py())), node.value[1] + size.as_py())
        yield flush(tries)

    return run


def text_owners(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", held_bytes: int = 32 << 20
) -> DataFrame:
    """One row per distinct text: byte length, SHA-256, id and number of the row that stays, and the number of copies.

    `rows` are numbered rows. A null text is an empty one. `keep` is "smallest" or "largest"; a null id only stays where every
    copy has a null id. `held_bytes` bounds the text that a task's tries hold at once.
    """
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    single = rows.select(
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("digest"),
        text.cast("binary").alias("text"),
        F.col("row").getField(id_col).cast("long").alias("keep_id"),
        F.col("number").alias("keep_number"),
        F.lit(1).cast("long").alias("group_size"),
    )
    largest = keep == "largest"
    local = single.mapInArrow(_own(False, largest, held_bytes), OWNERS)
    dealt = local.repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
    return dealt.mapInArrow(_own(True, largest, held_bytes), OWNERS).drop("text")


def find_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Every input row as a `row` struct with `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when their bytes are. One row of every text is marked kept, also where rows repeat
    their id or have none. An empty table gives no rows.
    """
    stored = numbered(docs, "exact-rows")
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    rows = stored.select(
        "row",
        "number",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("digest"),
    )
    return rows.join(text_owners(stored, id_col, text_col, keep), ["n_bytes", "digest"]).select(
        "row", "keep_id", "group_size", (F.col("number") == F.col("keep_number")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays (the one with the largest id)."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_exact_copies(docs.select("doc_id", "text"), keep="largest")
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
