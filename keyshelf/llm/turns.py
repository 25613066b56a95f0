"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn. Each
turn is kept (free), given the other role (3) or deleted (4), and empty turns are inserted (3). Blank and
repeated turns must go, and a truncated turn that stays costs 3. Of the cheapest edits, those whose
letters D, I, K and R come first in ASCII order are taken.

The dynamic program goes over blocks of at most about the square root of all turns. From the back, only the
costs at block ends are stored: each block gives the cheapest way between any two states, and these are
chained. Going forward, each block recomputes its costs from its end and lists its edits. Only the chaining
follows a conversation in order, so one that holds a third of all turns is still spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshelf.llm.corpus import staged

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# States: nothing yet, after the system's, a user's and an assistant's turn.
STATES = range(4)
BY_ROLE = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
FREE_ROLE = {0: 2, 1: 2, 2: 3, 3: 2}
ROLES = {2: "user", 3: "assistant"}
NEVER = float("inf")
FINISHED = [0.0, NEVER, NEVER, 0.0]



def with_inserts(costs: list[float]) -> list[float]:
    """Costs to finish from each state when turns may be inserted first."""
    user = min(costs[2], INSERT + costs[3])
    return [min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, min(costs[3], INSERT + user)]


def choices(turn: dict, state: int, after: list[float]) -> list[tuple[str, float, int]]:
    """Edits of a turn in ASCII order, with their cost to the end and the state behind them."""
    forced = turn["fault"] in ("blank", "duplicate")
    extra = DELETE * (turn["copies"] - 1)
    found = [("D", DELETE + extra + after[state], state)]
    if not forced:
        stays = extra + (TRUNCATED if turn["fault"] == "truncated" else 0)
        kept = BY_ROLE.get((turn["role"] or "")[:1], {}).get(state)
        if kept is not None:
            found.append(("K", stays + after[kept], kept))
        found.append(("R", stays + REROLE + after[FREE_ROLE[state]], FREE_ROLE[state]))
    return found


def costs_before(turns: list[dict], end: list[float]) -> list[list[float]]:
    """Costs to finish before each turn, and `end` behind the last one."""
    costs = [end]
    for turn in reversed(turns):
        costs.append(with_inserts([min(c for _, c, _ in choices(turn, s, costs[-1])) for s in STATES]))
    return costs[::-1]


def walk(turns: list[dict], costs: list[list[float]], state: int, final: bool) -> tuple[str, int]:
    """The cheapest edits from a state, least in ASCII order, and the state they end in."""
    edits, at = [], 0
    while at < len(turns) or final:
        moves = choices(turns[at], state, costs[at + 1]) if at < len(turns) else []
        edit, behind = next(((e, s) for e, c, s in moves if c == costs[at][state]), (None, state))
        if edit != "D" and INSERT + costs[at][FREE_ROLE[state]] == costs[at][state]:
            edits.append("I")
            state = FREE_ROLE[state]
        elif edit:
            edits.append(edit)
            state, at = behind, at + 1
        else:
            break
    return "".join(edits), state


def _cut(size: int) -> Callable:
    """Blocks of at most `size` turns of one conversation, from sorted turns, with their costs between states."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, held, number = None, [], 0

        def block() -> dict:
            ends = [costs_before(held, [0.0 if s == end else NEVER for s in STATES])[0] for end in STATES]
            return {"conv": conv, "task": held[0]["task"], "block": number, "turns": held, "costs": ends}

        for batch in batches:
            made = []
            for turn in batch.to_pylist():
                if held and (turn["conv"] != conv or len(held) == size):
                    made.append(block())
                    held, number = [], number + 1
                conv = turn["conv"]
                held.append(turn)
            yield from _rows(made, _block_type(batch.schema.field("conv").type))
        if held:
            yield from _rows([block()], _block_type(batch.schema.field("conv").type))

    return run


def _block_type(conv: pa.DataType) -> pa.Schema:
    turn = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("digest", pa.binary()), ("fault", pa.string()), ("copies", pa.int64())])
    return pa.schema([("conv", conv), ("task", pa.int32()), ("block", pa.int32()), ("turns", pa.list_(turn)), ("costs", pa.list_(pa.list_(pa.float64())))])


def _rows(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _chain_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs behind every block, from blocks sorted backwards."""
    conv, costs = None, None
    for batch in batches:
        ends, finals = [], []
        for row in batch.to_pylist():
            finals.append(costs is None or row["conv"] != conv)
            if finals[-1]:
                conv, costs = row["conv"], with_inserts(FINISHED)
            ends.append(costs)
            costs = [min(row["costs"][e][s] + costs[e] for e in STATES) for s in STATES]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv", "task", "block")), pa.array(ends, pa.list_(pa.float64())), pa.array(finals, pa.bool_())],
            ["conv", "task", "block", "end", "final"],
        )


def _walk_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's edits and last state for every state it may be entered in."""
    for batch in batches:
        walks, exits = [], []
        for row in batch.select(["turns", "end", "final"]).to_pylist():
            costs = costs_before(row["turns"], row["end"])
            found = [walk(row["turns"], costs, state, row["final"]) for state in STATES]
            walks.append([edits for edits, _ in found])
            exits.append([state for _, state in found])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv", "task", "block", "turns")), pa.array(walks, pa.list_(pa.string())), pa.array(exits, pa.list_(pa.int32()))],
            ["conv", "task", "block", "turns", "walks", "exits"],
        )


def _chain_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state that each block is entered in, from blocks in order."""
    conv, state = None, 0
    for batch in batches:
        entries = []
        for row in batch.to_pylist():
            state = state if row["conv"] == conv else 0
            conv = row["conv"]
            entries.append(state)
            state = row["exits"][state]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv", "task", "block")), pa.array(entries, pa.int32())], ["conv", "task", "block", "entry"]
        )


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, in order; the further copies of a turn are deleted together."""
    for batch in batches:
        made = []
        for row in batch.to_pylist():
            state, turns, at = row["entry"], iter(row["turns"]), 0
            place = {c: row[c] for c in ("conv", "task", "block")}
            for edit in row["walks"][state]:
                turn = {} if edit == "I" else next(turns)
                if edit in "IR":
                    state = FREE_ROLE[state]
                elif edit == "K":
                    state = BY_ROLE[turn["role"][0]][state]
                new_role = {"K": turn.get("role"), "D": None}.get(edit, ROLES.get(state))
                copies = turn.pop("copies", 1)
                made.append({**place, "at": at, "edit": edit, "new_role": new_role, "times": 1, **turn})
                if copies > 1:
                    fault = "blank" if turn["fault"] == "blank" else "duplicate"
                    made.append({**made[-1], "at": at + 1, "edit": "D", "new_role": None, "times": copies - 1, "fault": fault})
                at += 2
        yield from _rows(made, pa.schema([
            ("conv", batch.schema.field("conv").type), ("task", pa.int32()), ("block", pa.int32()), ("at", pa.int32()), ("edit", pa.string()),
            ("new_role", pa.string()), ("times", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("digest", pa.binary()), ("fault", pa.string()),
        ]))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and first fault."""
    text = F.coalesce("text", F.lit(""))
    bare = F.rtrim(text, F.lit(SPACE))
    light = turns.select(
        "conv", "turn", "role", F.unhex(F.sha2(text, 256)).alias("digest"), (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    distinct = light.groupBy(*light.columns).agg(F.count("*").alias("copies"))
    order = F.struct("turn")
    said = F.struct("conv", "role", "digest").alias("said")
    first = distinct.groupBy(said).agg(F.min(order).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(order > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    return distinct.withColumn("said", said).join(first, "said").select(
        "conv", "turn", "role", "digest", fault.alias("fault"), "copies"
    )


def repair_turns(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per edit: `conv_id`, its `place` in order, `edit`, and the `new_role` and `new_text` it leaves.

    An edit of a given turn also has its `turn`, `role`, first `fault` and how many `times` it is applied,
    as copies of one turn are deleted together. Turns go by number, null first; equal numbers by role and
    text. A null text is blank. A null role, like any unknown one, is never kept. Rows without a
    conversation id are one conversation. An empty table gives no rows.
    """
    turns = rows.select(
        F.struct(F.col(f"`{conv_col}`").alias("id")).alias("conv"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
        F.col(f"`{role_col}`").alias("role"), F.col(f"`{text_col}`").alias("text"),
    )
    conv = turns.schema["conv"].dataType.simpleString()
    block = ["conv", "task", "block"]
    keys = f"conv {conv}, task int, block int"
    turn = "array<struct<turn:long,role:string,digest:binary,fault:string,copies:long>>"
    size = int(turns.count() ** 0.5) + 1
    order = ["conv", "turn", "role", "digest"]
    ordered = _with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())
    blocks = staged(ordered.mapInArrow(_cut(size), f"{keys}, turns {turn}, costs array<array<double>>"), "turn-blocks")

    backwards = ["conv", F.desc("task"), F.desc("block")]
    costs = blocks.select(*block, "costs").repartition("conv").sortWithinPartitions(*backwards)
    ends = costs.mapInArrow(_chain_back, f"{keys}, end array<double>, final boolean")
    walked = blocks.drop("costs").join(ends, block).mapInArrow(_walk_blocks, f"{keys}, turns {turn}, walks array<string>, exits array<int>")
    walked = staged(walked, "turn-walks")
    exits = walked.select(*block, "exits").repartition("conv").sortWithinPartitions(*block)
    entries = exits.mapInArrow(_chain_forward, f"{keys}, entry int")
    edits = walked.drop("exits").join(entries, block).mapInArrow(
        _list_edits, f"{keys}, at int, edit string, new_role string, times long, turn long, role string, digest binary, fault string"
    )

    said = F.struct("conv", "turn", "role", "digest").alias("said")
    texts = turns.withColumn("digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))).groupBy(said).agg(F.first("text").alias("text"))
    stays = F.when(F.col("edit").isin("K", "R"), said).alias("said")
    return edits.withColumn("said", stays).join(texts, "said", "left").select(
        F.col("conv.id").alias("conv_id"), F.struct("task", "block", "at").alias("place"), "edit", "new_role",
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("new_text"), "turn", "role", "fault", "times",
    )


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit letters, pairs of roles out of order, and the digest of what is left, read edit by edit."""
    conv, digest, audit, before, illegal, any_left = None, None, [], None, 0, False

    def summary() -> dict:
        return {"conv": conv, "illegal": illegal, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    for batch in batches:
        made = []
        for row in batch.to_pylist():
            if digest is None or row["conv"] != conv:
                if digest is not None:
                    made.append(summary())
                conv, digest, audit, before, illegal, any_left = row["conv"], hashlib.sha256(), [], None, 0, False
            audit.append(row["edit"] * row["times"])
            if row["given"]:
                role = (row["role"] or "")[:1]
                illegal += row["times"] - (before is None or before + role in ("su", "ua", "au"))
                before = role
            if row["edit"] != "D":
                digest.update(f"{chr(10) if any_left else ''}{row['new_role']}:{row['new_text']}".encode())
                any_left = True
        yield from _rows(made, _summary_type(batch.schema))
    if digest is not None:
        yield from _rows([summary()], _summary_type(batch.schema))


def _summary_type(schema: pa.Schema) -> pa.Schema:
    return pa.schema([schema.field("conv"), ("illegal", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation in `edits`, as `repair_turns` gives them.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` count turns by first fault, and
    `illegal` neighbours whose roles are out of order. `cost` and `audit` are those of the edits, and
    `repaired_sha256` is the digest of the repaired turns as lines of `role:text`.
    """
    conv = F.struct("conv_id").alias("conv")
    spent = F.when(F.col("edit") == "D", DELETE).when(F.col("edit").isin("I", "R"), INSERT).otherwise(0)
    spent = spent + F.when((F.col("edit") != "D") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.coalesce(F.sum(F.when(F.col("fault") == f, F.col("times"))), F.lit(0)).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = edits.groupBy(conv).agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *faults, F.sum(spent * F.col("times")).alias("cost"))
    given = (F.col("edit") != "I").alias("given")
    told = edits.select(conv, "place", "edit", "times", given, "role", "new_role", "new_text").repartition("conv").sortWithinPartitions("conv", "place")
    kind = told.schema["conv"].dataType.simpleString()
    read = told.drop("place").mapInArrow(_summarise, f"conv {kind}, illegal long, audit string, repaired_sha256 string")
    return counts.join(read, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
