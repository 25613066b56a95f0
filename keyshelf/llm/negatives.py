"""Hard negatives for contrastive training, found by inner product in cover trees.

An anchor's positives are the rows of its label with the greatest inner products. Its hard negatives are
rows of other labels that score almost as high as a positive, but not higher.

Rows are ordered by label and cut into blocks of bounded size, and every block gets a cover tree. A further
coordinate brings all vectors of a block to one length, so that distances bound inner products: what a node
covers lies within its radius around its centre. A search opens the nodes with the greatest bound first,
skips those that lie outside every score window or below the results so far, and computes the scores of the
leaves it reaches. Anchors meet every tree in blocks; each tree adds only a few rows to an anchor's result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyshelf.llm.corpus import staged

BLOCK, ANCHORS = 2048, 256
LEAF, SHRINK = 64, 0.7
TREE = "tree long, ids array<long>, labels array<string>, width int, vectors binary, nodes binary"
FOUND = "anchor long, positive long, positive_score double, id long, score double"


def matrix(vectors: list[list[float]], width: int) -> np.ndarray:
    """Vectors as rows of one width; short ones are filled with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[:width]
    return rows


def level(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate that gives all of them the length of the longest."""
    norms = np.square(vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(norms.max(initial=0) - norms)])


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of points, and nodes of (centre, radius, first point, end, first child, end).

    Each level covers a node's points by balls of a smaller radius around some of them. A node stays a leaf
    when it is small, or when that would take balls for few points each.
    """
    order, nodes, at = np.arange(len(points)), [(0, None, 0, len(points), 0, 0)], 0
    while at < len(nodes):
        centre, _, start, end, *_ = nodes[at]
        members = order[start:end]
        distance = np.linalg.norm(points[members] - points[centre], axis=1)
        radius, children = distance.max(), []
        if end - start > LEAF and radius > 0:
            while len(members) and len(children) <= (end - start) // 8:
                near = distance <= SHRINK * radius
                children.append((centre, members[near]))
                members = members[~near]
                if len(members):
                    centre = members[0]
                    distance = np.linalg.norm(points[members] - points[centre], axis=1)
            if len(members):
                children = []
        nodes[at] = (nodes[at][0], radius, start, end, len(nodes), len(nodes) + len(children))
        for centre, members in children:
            order[start : start + len(members)] = members
            nodes.append((centre, None, start, start + len(members), 0, 0))
            start += len(members)
        at += 1
    return order, np.array(nodes, dtype=float)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A cover tree for each block of rows."""
    tree = TaskContext.get().partitionId() << 32
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            vectors = batch.column("vector").to_pylist()
            points = matrix(vectors, max(map(len, vectors)))
            order, nodes = cover_tree(level(points))
            # Centres are given by their place in the new order.
            place = np.argsort(order)
            nodes[:, 0] = place[nodes[:, 0].astype(int)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([tree]), *(pa.array([batch.column(c).take(pa.array(order)).to_pylist()]) for c in ("id", "label")),
                    pa.array([points.shape[1]], pa.int32()), pa.array([points[order].tobytes()]), pa.array([nodes.tobytes()]),
                ],
                ["tree", "ids", "labels", "width", "vectors", "nodes"],
            )
            tree += 1


class Tree:
    """Searches one block for the best rows within windows of scores."""

    def __init__(self, row: dict) -> None:
        self.ids, self.labels = np.array(row["ids"]), np.array(row["labels"])
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), row["width"])
        self.nodes = np.frombuffer(row["nodes"]).reshape(-1, 6)
        self.length = float(np.square(self.vectors).sum(axis=1).max(initial=0))
        self.slack = 1e-9 * (1 + self.length)

    def bounds(self, nodes: np.ndarray, query: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of the query with what the nodes cover."""
        both = self.length + scale * scale * float(query @ query)
        away = np.sqrt(np.maximum(both - 2 * scale * (self.vectors[nodes[:, 0].astype(int)] @ query), 0))
        radius = nodes[:, 1]
        least, most = both - np.square(away + radius), both - np.square(np.maximum(away - radius, 0))
        return (least / 2 - self.slack) / scale, (most / 2 + self.slack) / scale

    def search(self, query: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int) -> list[list[tuple[float, int]]]:
        """For each window, the first `count` allowed rows by score, greatest first, then by id."""
        found: list[list[tuple[float, int]]] = [[] for _ in lows]
        floors = lows.astype(float)
        norm = float(np.sqrt(query @ query))
        scale = np.sqrt(self.length) / norm if norm and self.length else 1.0
        least, most = self.bounds(self.nodes[:1], query, scale)
        heap = [(-most[0], 0, least[0])]
        while heap:
            most_here, node, least_here = heapq.heappop(heap)
            if not ((-most_here >= floors) & (least_here <= highs)).any():
                continue
            _, _, start, end, child, behind = self.nodes[node].astype(int)
            if child < behind:
                least, most = self.bounds(self.nodes[child:behind], query, scale)
                for k in range(behind - child):
                    heapq.heappush(heap, (-most[k], child + k, least[k]))
                continue
            scores = self.vectors[start:end] @ query
            for k, high in enumerate(highs):
                fits = np.flatnonzero(allowed[start:end] & (scores >= floors[k]) & (scores <= high))
                if len(fits) > count:
                    fits = fits[np.lexsort((self.ids[start:end][fits], -scores[fits]))[:count]]
                found[k] = sorted([*found[k], *zip(-scores[fits], self.ids[start:end][fits].tolist())])[:count]
                if len(found[k]) == count:
                    floors[k] = max(floors[k], -found[k][-1][0])
        return [[(-score, row) for score, row in rows] for rows in found]


def _search(count: int, percent: float) -> Callable:
    """The best rows of each tree for each anchor that it meets.

    An anchor without positives looks for rows of its own label, one with positives for rows of others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree, made = Tree(row), []
                for anchor in row["anchors"]:
                    query = matrix([anchor["vector"]], row["width"])[0]
                    same = tree.labels == anchor["label"]
                    positives = anchor["positives"]
                    if positives is None:
                        allowed, positives = same & (tree.ids != anchor["id"]), [{"id": None, "score": None}]
                        lows, highs = np.array([-np.inf]), np.array([np.inf])
                    else:
                        allowed, highs = ~same, np.array([p["score"] for p in positives])
                        lows = percent * highs / 100
                    if allowed.any():
                        for positive, rows in zip(positives, tree.search(query, allowed, lows, highs, count)):
                            made += [(anchor["id"], positive["id"], positive["score"], other, score) for score, other in rows]
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
                columns = list(zip(*made)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "positive", "positive_score", "id", "score"]
                )

    return run


def _ranked(found: DataFrame, per: list[str], count: int) -> DataFrame:
    """The first `count` rows of each group by score, then id, with their `rank`."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: float = 80,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`).

    `anchors` holds the ids of the anchors. Each has as positives the first rows of its label, and each
    positive the first rows of other labels that score at least `percent` of its score and no more than it.
    Rows are ordered by inner product, greatest first, then by id. Rows without an id or label, or with a
    missing or non-finite component, take no part. Short vectors count as filled up with zeros. Rows that
    repeat an id are candidates of their own, but one anchor.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    clean = rows.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label"),
        F.when(usable, vector).alias("vector"),
    ).dropna()
    # Equal vectors of a label score alike, so only the first of them can come into a result.
    copies = Window.partitionBy("label", "vector").orderBy("id")
    most = max(positives, negatives) + 1
    first = clean.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("copy")
    dealt = first.repartitionByRange("label", "id").sortWithinPartitions("label", "id")
    trees = staged(dealt.mapInArrow(_plant, TREE), "cover-trees")
    wanted = anchors.select(F.col(f"`{id_col}`").cast("long").alias("id")).distinct()
    asked = clean.join(wanted, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = staged(asked.select("id", "row.*"), "anchors")
    blocks = asked.count() // ANCHORS + 1
    names = trees.select("tree")

    def searched(queries: DataFrame, count: int) -> DataFrame:
        packed = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "label", "vector", "positives")).alias("anchors"))
        # Every tree gets every anchor, which compresses well and so looks small enough to be broadcast. It is not.
        sent = packed.hint("merge").join(_each_tree(names, blocks), "block")
        return trees.join(sent.hint("merge"), "tree").drop("tree", "block").mapInArrow(_search(count, percent), FOUND)

    none = F.lit(None).cast("array<struct<id:long,score:double>>").alias("positives")
    own = _ranked(searched(asked.select("*", none), positives), ["anchor"], positives)
    listed = own.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    others = searched(asked.hint("merge").join(staged(listed, "positives"), "id"), negatives)
    return _ranked(others, ["anchor", "positive", "positive_score"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def _each_tree(names: DataFrame, blocks: int) -> DataFrame:
    """Every tree once for each block of anchors."""
    return names.select("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"))
