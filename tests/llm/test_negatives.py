import numpy as np

from keyshelf.llm.negatives import Tree, cover_tree, hard_negatives, level


def brute_force(rows, anchors, percent=80):
    """Every anchor's hard negatives, by scoring all rows."""
    rows = [(i, v, lab) for i, v, lab in rows if v and lab is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in rows)
    rows = [(i, np.array(v + [0.0] * (width - len(v))), lab) for i, v, lab in rows]
    found = set()
    for anchor, vector, label in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-float(v @ vector), i, lab) for i, v, lab in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score][:5]
            found |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)}
    return found


def grouped_vectors(rng, count):
    centres = rng.integers(-60, 60, (12, 8))
    return (centres[rng.integers(0, 12, count)] + rng.integers(-6, 7, (count, 8))).astype(float)


def test_tree_covers_every_point_once():
    points = level(grouped_vectors(np.random.default_rng(1), 900))
    order, nodes = cover_tree(points)
    assert sorted(order) == list(range(900)) and len(nodes) > 20
    for centre, radius, start, end, child, behind in nodes:
        inside = points[order[int(start) : int(end)]]
        assert np.linalg.norm(inside - points[int(centre)], axis=1).max() <= radius
        if child < behind:
            assert sum(e - s for _, _, s, e, _, _ in nodes[int(child) : int(behind)]) == end - start


def test_search_skips_nodes_outside_the_windows(monkeypatch):
    vectors = grouped_vectors(np.random.default_rng(2), 1500)
    order, nodes = cover_tree(level(vectors))
    nodes[:, 0] = np.argsort(order)[nodes[:, 0].astype(int)]
    tree = Tree({"ids": order.tolist(), "labels": ["a"] * 1500, "width": 8, "vectors": vectors[order].tobytes(), "nodes": nodes.tobytes()})
    opened = []
    bounds = Tree.bounds
    monkeypatch.setattr(Tree, "bounds", lambda self, some, *rest: opened.append(len(some)) or bounds(self, some, *rest))
    query = vectors[7]
    high = float(query @ query)
    (rows,) = tree.search(query, np.ones(1500, bool), np.array([0.8 * high]), np.array([high]), 5)
    scores = vectors @ query
    expected = sorted((-s, i) for i, s in enumerate(scores) if 0.8 * high <= s <= high)[:5]
    assert [(-s, i) for s, i in rows] == expected
    assert sum(opened) < len(nodes)


def test_negatives_equal_brute_force_on_odd_rows(spark):
    """Groups of near vectors, many copies of one, and rows that take no part."""
    rng = np.random.default_rng(3)
    vectors = grouped_vectors(rng, 700).tolist()
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], i % 2) for i in range(60)]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [1.0, None], 1), (2003, [float("nan")] * 8, 1), (2004, [float("inf")] * 8, 2),
             (2005, vectors[5], None), (2006, [0.0] * 8, 1), (2007, [50.0, 3.0], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as tree")
    anchors = {*range(0, 700, 20), 1000, 1001, 2000, 2005, 2006, 2007}
    found = hard_negatives(frame, frame.where(frame.vec_id.isin(*anchors)))
    assert {tuple(r) for r in found.collect()} == brute_force(rows, anchors)
    assert hard_negatives(frame.limit(0), frame).count() == 0


def test_anchors_are_not_broadcast(spark):
    """Every tree gets every anchor, so a broadcast would grow with the square of the table."""
    rng = np.random.default_rng(4)
    rows = [(i, v, i % 3) for i, v in enumerate(grouped_vectors(rng, 300).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives(frame, frame.where("vec_id % 10 = 0"))
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
