"""Exact copies, near copies and repeated passages against brute force on small made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near
from keyshelf.llm.components import connected_components
from keyshelf.llm.exact_copies import RadixTrie, find_exact_copies
from keyshelf.llm.near_copies import drop_near_copies, near_copies
from keyshelf.llm.repeats import LENGTH, remove_repeats


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: exact copies, copies with some words changed, shared passages and odd ones."""
    draw, out = random.Random(4), []
    shared = prose(99, 40)
    for k in range(25):
        base = prose(k, 80)
        out += [base, base, f"{prose(1000 + k, 10)} {shared} {prose(2000 + k, 10)}"]
        for edits in (1, 2, 3, 9):
            words = base.split(" ")
            for _ in range(edits):
                words[draw.randrange(len(words))] = "new"
            out.append(" ".join(words))
    return [*out, None, "", "  ", "two words", "two words", "ab" * 300, "é" * 120, "x" + "é" * 120]


def test_trie_splits_edges():
    trie = RadixTrie()
    keys = [b"", b"romane", b"romanus", b"rom", b"romulus", b"\x00\xff", b"romane"]
    for key in keys:
        node = trie.terminal(key)
        node.value = (node.value or 0) + 1
    assert dict(trie.items()) == {k: keys.count(k) for k in keys}


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_copies(spark, texts, keep, best):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    found = find_exact_copies(docs, keep=keep).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(texts)
    for i, keep_id, size, kept, digest in found:
        group = groups[texts[i] or ""]
        assert (keep_id, size, kept) == (best(group), len(group), i == best(group))
        assert digest == hashlib.sha256((texts[i] or "").encode()).hexdigest()


@pytest.mark.parametrize("sizes", [{}, {"part": 3, "bucket": 5}])
def test_near_copies(spark, texts, sizes):
    """Against all pairs. With small sizes, groups are dealt in parts and compared in blocks."""
    texts = texts + [" ".join([*prose(7, 80).split(" ")[:-1], f"end{k}"]) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    owner = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((owner[i], owner[j]))
                owner = [low if o == high else o for o in owner]
    found = near_copies(docs, **sizes).collect()
    assert {r["id"]: r["component_id"] for r in found} == dict(enumerate(owner))
    assert {r["id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert drop_near_copies(docs).count() == len(set(owner))


def test_rows_with_repeated_or_missing_ids(spark):
    """Every text stays once, whatever the ids; made-up rows."""
    base, other = prose(1, 80), prose(2, 80)
    near = base.rsplit(" ", 1)[0] + " new"
    rows = [(1, base), (1, base), (None, other), (None, other), (2, near), (2, prose(3, 80)), (None, prose(4, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for keep in ("largest", "smallest"):
        once = find_exact_copies(docs, keep=keep).where("kept").select("row.*")
        assert sorted(r["text"] for r in once.collect()) == sorted({t for _, t in rows})
    left = [r["text"] for r in drop_near_copies(docs).collect()]
    assert sorted(left) == sorted([base, other, prose(3, 80), prose(4, 80)])


def test_pipeline_drops_near_copies_from_80_percent(spark):
    words = prose(5, 104).split(" ")
    changed = [*words[:50], "new", *words[51:98], "new", *words[99:]]  # 90 of 110 joint shingles: 82 percent
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert drop_near(spark, docs, "").count() == 1 and drop_near_copies(docs).count() == 2


def without_repeats(texts):
    """What is left of each text, and how many bytes went, looking up every 100-byte string."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - LENGTH + 1):
            piece = data[at : at + LENGTH]
            if piece in seen:
                gone[at : at + LENGTH] = [True] * LENGTH
            seen.add(piece)
        yield bytes(b for b, g in zip(data, gone) if not g), sum(gone)


def test_repeated_passages(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["id"]: (bytes(r["kept"]), r["n_removed"]) for r in remove_repeats(docs).collect()}
    assert found == dict(enumerate(without_repeats(texts)))


def test_repeated_passages_in_rows_that_share_ids(spark):
    """Made-up rows: ids repeat or are missing, and some rows are equal."""
    shared = prose(7, 50)
    rows = [(7, prose(1, 60)), (7, shared), (7, f"{prose(2, 40)} {shared}"), (None, shared), (None, prose(3, 60)), (3, shared), (9, prose(1, 60)), (9, prose(1, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = [tuple(r) for r in docs.orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text")).collect()]
    expected = sorted((i is None, i or 0, *left) for (i, _), left in zip(order, without_repeats([t for _, t in order])))
    found = remove_repeats(docs.repartition(3)).collect()
    assert sorted((r["id"] is None, r["id"] or 0, bytes(r["kept"]), r["n_removed"]) for r in found) == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 51: 50}


def test_odd_rows_and_empty_tables(spark, odd_rows):
    for docs, rows in ((odd_rows, 7), (odd_rows.limit(0), 0)):
        assert find_exact_copies(docs).count() == rows
        assert near_copies(docs).count() == rows
        assert remove_repeats(docs).count() == rows
        assert drop_near_copies(docs).columns == docs.columns
