import functools
import hashlib
import random

from keyshelf.llm.turns import repair_turns, summarise_repairs

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def by_hand(turns):
    """The summary of one conversation, trying every edit."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", hashlib.sha256((t[2] or "").encode()).digest()))
    faults, seen = [], set()
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(at, last, inserts=0):
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        free = {"": "u", "s": "u", "u": "a", "a": "u"}[last]

        def add(cost, letter, line, rest):
            found.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserts < 3:
            add(3, "I", (f"{NAMES[free]}:",), best(at, free, inserts + 1))
        if at < len(turns):
            _, role, text = turns[at]
            add(4, "D", (), best(at + 1, last))
            if faults[at] not in ("blank", "duplicate"):
                late = 3 * (faults[at] == "truncated")
                kept = AFTER.get((last, (role or "")[:1]))
                if kept:
                    add(late, "K", (f"{role}:{text}",), best(at + 1, kept))
                add(late + 3, "R", (f"{NAMES[free]}:{text}",), best(at + 1, free))
        return min(found, default=(10**9, "", ()))

    for at in range(len(turns), 0, -1):
        for last in ("", "s", "u", "a"):
            best(at, last)
    cost, audit, lines = best(0, "")
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [(t[1] or "")[:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def summaries(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r["conv_id"]: tuple(r)[1:] for r in summarise_repairs(repair_turns(frame)).collect()}


def test_repairs_equal_trying_every_edit(spark):
    """Made-up turns with every fault, repeated rows and turn numbers, and missing values."""
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut", "", None, " \n", "Longer text. ", "é…"]
    rows = []
    for conv in [*range(60), None]:
        for _ in range(rng.randrange(1, 13)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows += [(conv, rng.choice([None, *range(12)]), role, rng.choice(texts))] * rng.choice([1, 1, 1, 3])
    expected = {c: by_hand([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert summaries(spark, rows) == expected


def test_long_conversation_over_many_blocks(spark):
    rng = random.Random(6)
    roles = ["system", *(rng.choice(["user", "assistant"]) for _ in range(1500))]
    rows = [(1, n, role, f"Turn {n}" + rng.choice([".", ".", ""])) for n, role in enumerate(roles)]
    assert summaries(spark, rows) == {1: by_hand([r[1:] for r in rows])}


def test_repaired_turns(spark):
    """Made-up chat: a repeated question and an answer that is missing."""
    rows = [(1, 0, "user", "Hello?"), (1, 0, "user", "Hello?"), (1, 2, "user", "Anyone?"), (1, 3, "assistant", "Yes.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as task", "2 as conv")
    edits = repair_turns(frame).orderBy("place").select("edit", "new_role", "new_text", "fault", "times").collect()
    assert [tuple(e) for e in edits] == [
        ("K", "user", "Hello?", None, 1), ("D", None, None, "duplicate", 1), ("I", "assistant", "", None, 1),
        ("K", "user", "Anyone?", None, 1), ("K", "assistant", "Yes.", None, 1),
    ]
    assert repair_turns(frame.limit(0)).count() == 0
