"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its five-word shingles. Documents with equal sets are one class from the
start. Of each class, a signature of minimum hashes is cut into chunks of three. Two sets of the asked
similarity differ in few of the symbols, so by the pigeonhole principle some chunk has at most one error;
every chunk is indexed three times, each time without one of its symbols, and such a pair meets there.

Documents that meet are compared by 128 eight-bit symbols, and what passes is confirmed on full shingle
sets. First each document is only paired with the most similar one in its bucket, which joins most groups
of copies with few links. Then all remaining pairs between different components are compared, by 512
symbols, so that few pairs below the asked similarity need their full sets.

No task holds a large bucket. The first pass deals it in parts, in another random order for each key, so
that copies separated in one bucket meet in the next. The second pass compares it in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.components import connected_components
from keyshelf.llm.corpus import neighbours, numbered, read_table, staged
from keyshelf.llm.shingles import mix, shingle_sets

WIDTH = 5
CHUNKS, PER_CHUNK = 5, 3
SYMBOLS, MORE_SYMBOLS = 128, 512
PART, BUCKET = 1000, 4000
SIGNED = "id long, doc long, n_shingles long, set_a long, set_b long, keys array<long>, finer array<long>, sketch binary"
CELL = ["cell", "slot", "id", "component", "n_shingles", "keys", "sketch"]


def chunk_keys(symbols: np.ndarray, chunks: int) -> np.ndarray:
    """Index keys of signatures, one row each: every chunk, each time without one of its symbols."""
    keys = []
    for chunk in range(chunks):
        part = symbols[:, chunk * PER_CHUNK : (chunk + 1) * PER_CHUNK]
        for left_out in range(PER_CHUNK):
            key = np.full(len(part), chunk * PER_CHUNK + left_out, dtype=np.uint64)
            for j in range(PER_CHUNK):
                if j != left_out:
                    key = mix(key ^ part[:, j])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def minimum_hashes(shingles: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """Signatures of `count` symbols, one row per set; zeros for an empty set."""
    filled = np.flatnonzero(np.diff(bounds))
    symbols = np.zeros((len(bounds) - 1, count), dtype=np.uint64)
    for k in range(count if len(filled) else 0):
        turned = (shingles ^ mix(np.uint64([k]))) * (mix(np.uint64([k + 1000])) | np.uint64(1))
        symbols[filled, k] = np.minimum.reduceat(turned ^ (turned >> np.uint64(32)), bounds[:-1][filled])
    return symbols


def sketches(symbols: np.ndarray) -> pa.Array:
    """Eight bits of every symbol."""
    return pa.array([row.tobytes() for row in mix(symbols).astype(np.uint8)], pa.binary())


def _sketch_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            symbols = minimum_hashes(*shingle_sets(batch.column("body"), WIDTH), MORE_SYMBOLS)
            yield pa.RecordBatch.from_arrays([batch.column("id"), sketches(symbols)], ["id", "sketch"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set hashes, index keys and sketch of every text."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            shingles, bounds = shingle_sets(batch.column("body"), WIDTH)
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            symbols = minimum_hashes(shingles, bounds, SYMBOLS)
            sums = np.zeros((batch.num_rows, 2), dtype=np.uint64)
            if len(filled):
                for k in range(2):
                    sums[filled, k] = np.add.reduceat(mix(shingles + np.uint64(k)), bounds[:-1][filled])
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))
                for keys in (chunk_keys(symbols, CHUNKS), chunk_keys(symbols[:, CHUNKS * PER_CHUNK :], CHUNKS))
            ]
            columns = [batch.column("id"), batch.column("doc"), pa.array(sizes), *(pa.array(s.view(np.int64).copy()) for s in sums.T), *lists, sketches(symbols)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "doc", "n_shingles", "set_a", "set_b", "keys", "finer", "sketch"])


def _met(part: int) -> Callable:
    """Rows that share their key with another row, from rows sorted by key; each key in parts of `part` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch, before, behind in neighbours((b, b.column("key").to_numpy()) for b in batches):
            at = np.arange(batch.num_rows)
            place = at - np.maximum.accumulate(np.where(before, -seen, at))
            seen = int(place[-1]) + 1
            yield batch.append_column("part", pa.array(place // part)).filter(pa.array(before | behind))

    return run


def _compare(similarity: float, nearest: bool) -> Callable:
    """Pairs within each cell of sorted rows that their sketches leave possible.

    With `nearest`, each row is only paired with the most similar one before it. Otherwise all pairs of
    different components are given, each in the first bucket that both documents share.
    """

    def pairs(bucket: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, sizes, parts = (bucket[c].to_numpy() for c in ("id", "n_shingles", "component"))
        sketch = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        # An estimate from so many symbols stays within five standard deviations of the true similarity.
        least = sketch.shape[1] * (similarity - 5 * (similarity * (1 - similarity) / sketch.shape[1]) ** 0.5)
        keys = bucket["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        slot = bucket["slot"][0].as_py()
        for j in range(1, len(ids)):
            possible = np.flatnonzero(
                (parts[:j] != parts[j]) & (np.minimum(sizes[:j], sizes[j]) >= similarity * np.maximum(sizes[:j], sizes[j]))
            )
            alike = (sketch[possible] == sketch[j]).sum(axis=1)
            close = alike >= least
            possible, alike = possible[close], alike[close]
            if nearest and len(possible):
                possible = possible[[np.argmax(alike)]]
            elif slot >= 0 and len(possible):
                possible = possible[(keys[possible] == keys[j]).argmax(axis=1) == slot]
            if len(possible):
                yield ids[possible], np.full(len(possible), ids[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def buckets() -> Iterator[pa.Table]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                key = batch.column("cell").to_numpy()
                edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
                for a, b in zip(edges, edges[1:]):
                    if held and b > a and held[0].column("cell")[0].as_py() != key[a]:
                        yield pa.Table.from_batches(held)
                        held = []
                    if b > a:
                        held.append(batch.slice(a, b - a))
            if held:
                yield pa.Table.from_batches(held)

        for bucket in buckets():
            for a, b in pairs(bucket.combine_chunks()) if bucket.num_rows > 1 else ():
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _confirm(percent: int) -> Callable:
    """Keep pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                (one, at_one), (two, at_two) = (shingle_sets(batch.column(c), WIDTH) for c in ("body_a", "body_b"))
                keep = []
                for k in range(batch.num_rows):
                    x, y = one[at_one[k] : at_one[k + 1]], two[at_two[k] : at_two[k + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return run


def _compared(cells: DataFrame, similarity: float, nearest: bool) -> DataFrame:
    """Candidate pairs (`a`, `b`) of rows with the columns CELL."""
    dealt = cells.select(*CELL).repartition("cell").sortWithinPartitions("cell", "id")
    return dealt.mapInArrow(_compare(similarity, nearest), "a long, b long")


def _mixed(rows: DataFrame) -> DataFrame:
    """Rows of buckets that hold several components, with the bucket's `rows`, `main` component and rows of `others`."""
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    buckets = parts.groupBy("key").agg(F.sum("n").alias("rows"), F.max(F.struct("n", "component")).alias("most"))
    buckets = buckets.select("key", "rows", F.col("most.component").alias("main"), (F.col("rows") - F.col("most.n")).alias("others"))
    return rows.join(buckets.where("others > 0"), "key")


def _dealt(rows: DataFrame, bucket: int) -> DataFrame:
    """Rows of mixed buckets in cells of at most about twice `bucket` rows, where all pairs of different components meet.

    Each row belongs to one block of its bucket. The rows outside of the largest component also visit all
    blocks, in as many groups as keep a cell small.
    """
    blocks, visits = F.ceil(F.col("rows") / bucket), F.ceil(F.col("others") / bucket)
    block, visit = F.pmod(F.xxhash64("id"), blocks), F.pmod(F.xxhash64("id", F.lit(1)), visits)
    none = F.lit(0).cast("long")
    belongs = F.transform(F.sequence(none, visits - 1), lambda v: F.xxhash64("key", block, v))
    visiting = F.transform(F.sequence(none, blocks - 1), lambda b: F.xxhash64("key", b, visit))
    cells = (
        F.when(F.col("rows") <= bucket, F.array("key"))
        .when(F.col("component") == F.col("main"), belongs)
        .otherwise(F.array_union(belongs, visiting))
    )
    return rows.withColumn("cell", F.explode(cells))


def _grouped(stored: DataFrame, percent: int, id_col: str, text_col: str, part: int = PART, bucket: int = BUCKET) -> DataFrame:
    """(`number`, `id`, `n_shingles`, `component_id`, `kept`) of numbered rows; inside, rows go by their number."""
    similarity = percent / 100
    field = F.col("row").getField
    texts = stored.select(
        F.col("number").alias("id"), F.coalesce(field(id_col).cast("long"), F.lit(-1)).alias("doc"),
        F.coalesce(field(text_col), F.lit("")).alias("body"),
    )
    signed = staged(texts.mapInArrow(_sign, SIGNED), "near-signed")
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("owner"))
    owners = signed.join(classes, same).where("id = owner").select("id", "n_shingles", "keys", "finer", "sketch")
    met = (
        owners.select("id", F.posexplode("keys").alias("slot", "key")).repartition("key")
        .sortWithinPartitions("key", F.xxhash64("key", "id")).mapInArrow(_met(part), "id long, slot int, key long, part long")
    )
    rows = met.join(owners, "id").withColumn("component", F.col("id")).withColumn("cell", F.xxhash64("key", "part"))
    rows = staged(rows.drop("part"), "near-buckets")
    bodies = staged(texts.drop("doc").join(rows.select("id").distinct(), "id"), "near-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        with_a = pairs.distinct().join(bodies.select(F.col("id").alias("a"), F.col("body").alias("body_a")), "a")
        both = with_a.join(bodies.select(F.col("id").alias("b"), F.col("body").alias("body_b")), "b")
        return staged(both.mapInArrow(_confirm(percent), "a long, b long"), "near-links")

    links = confirmed(_compared(rows, similarity, nearest=True))
    joined = connected_components(links)
    rows = rows.drop("component", "cell", "sketch").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows = staged(_mixed(rows), "near-open")
    finer = rows.where(F.col("others") > bucket).drop("rows", "main", "others").withColumn("more", F.explode("finer"))
    finer = finer.withColumn("key", F.xxhash64("key", "more")).withColumn("slot", F.lit(-1)).drop("more")
    cells = _dealt(rows.where(F.col("others") <= bucket).unionByName(_mixed(finer)), bucket)
    fine = bodies.join(rows.select("id").distinct(), "id").select("id", "body").mapInArrow(_sketch_finely, "id long, sketch binary")
    links = links.union(confirmed(_compared(cells.join(fine, "id"), similarity, nearest=False)))
    joined = connected_components(links).withColumnRenamed("id", "owner")
    found = signed.select("id", "doc", *same).join(classes, same, "left").join(joined, "owner", "left")
    found = staged(found.select("id", "doc", "n_shingles", F.coalesce("component", "owner", "id").alias("component")), "near-found")
    first = found.groupBy("component").agg(F.min(F.struct("doc", "id")).alias("first"))
    return found.join(first, "component").select(
        F.col("id").alias("number"), F.col("doc").alias("id"), "n_shingles", F.col("first.doc").alias("component_id"),
        (F.col("id") == F.col("first.id")).alias("kept"),
    )


def near_copies(
    docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text", part: int = PART, bucket: int = BUCKET
) -> DataFrame:
    """(`id`, `n_shingles`, `component_id`, `kept`) for every row.

    Two rows are linked when they share at least `percent` of their joint shingles. A component's id is
    its smallest document id, and one row with that id is kept. A text without words has no shingles and
    no links. A null id counts as -1; rows that repeat an id are documents of their own.
    Tasks compare `part` rows at a time at first, then about `bucket` rows.
    """
    return _grouped(numbered(docs, "near-rows"), percent, id_col, text_col, part, bucket).drop("number")


def drop_near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` without the near copies of kept rows."""
    stored = numbered(docs, "near-rows")
    kept = _grouped(stored, percent, id_col, text_col).where("kept").select("number")
    return stored.join(kept, "number", "left_semi").select("row.*")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
