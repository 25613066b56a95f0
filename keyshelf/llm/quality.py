"""Quality rules whose cutoffs are certified on labelled documents.

Each rule measures one kind of damage as a share between 0 and 1 and rejects a document above a
cutoff. Cutoffs are chosen per stratum. From lenient to strict, a cutoff is certified while an exact
binomial test on the good labelled documents shows that it rejects at most `risk` of them. Testing
stops at the first failure, so the order needs no correction, and the error level is divided by the
number of (stratum, rule) pairs. Among certified cutoffs, the one that rejects the most bad documents
net of good ones is used. Without enough labels nothing is certified, and the rule rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.corpus import read_table, staged
from keyshelf.llm.shingles import IS_SPACE, buffer_of, run_hashes, text_blocks, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")
RULES = {
    "symbols": "n_symbols / n_words",
    "repeats": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "capitals": "n_upper / word_chars",
}
STEPS = 100
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def text_counts(texts: pa.Array, window: int = 5) -> dict[str, np.ndarray]:
    """COUNTS for every text of an array without nulls."""
    data, starts = buffer_of(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[starts])

    words, bounds = word_hashes(data, starts, lower=False)
    line, line_at, line_bounds = run_hashes(data, starts, data == 10, lower=False)
    spoken = np.append(0, np.cumsum(~IS_SPACE[data]))
    ends = np.append(line_at[1:], len(data)) if len(line_at) else line_at
    with_word = spoken[ends] > spoken[line_at]
    line_text = np.repeat(np.arange(len(texts)), np.diff(line_bounds))[with_word]
    return {
        "n_words": np.diff(bounds),
        "word_chars": per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[~first_of(line_text, line[with_word])], minlength=len(texts)),
        "n_repeat_words": repeated_words(words, bounds, window),
        "n_upper": per_text(UPPER[data]),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
    }


def first_of(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks each first occurrence of a value within its owner."""
    order = np.lexsort((np.arange(len(values)), values, owner))
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    first = np.empty(len(values), dtype=bool)
    first[order] = new
    return first


def repeated_words(words: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Per text, the words that lie in a word window found at least twice in that text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= window:
        weights = np.array([2 * (7919**j) + 1 for j in range(window)], dtype=np.uint64)
        last = len(words) - window + 1
        key = sum(words[j : j + last] * weights[j] for j in range(window))
        inside = np.flatnonzero(owner[:last] == owner[window - 1 :])
        order = inside[np.lexsort((key[inside], owner[inside]))]
        same = (key[order][1:] == key[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        twice = order[np.append(False, same) | np.append(same, False)] if len(order) else order
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + window, -1)
    return np.bincount(owner[np.cumsum(covered[:-1]) > 0], minlength=len(bounds) - 1)


def _count(text_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            body = batch.column("body") if "body" in batch.schema.names else row.field(text_col).fill_null("")
            for begin, end in text_blocks(body):
                counts = text_counts(body.slice(begin, end - begin))
                kept = [c.slice(begin, end - begin) for c in (row, batch.column("stratum"))]
                columns = [*kept, *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "stratum", *COUNTS])

    return run


def measure(docs: DataFrame, keep: list[str], text_col: str = "text", stratum_col: str | None = None) -> DataFrame:
    """The columns `keep` of each row as a `row` struct, with its `stratum` and COUNTS."""
    stratum = F.col(f"`{stratum_col}`").cast("string") if stratum_col else F.lit("all")
    body = [] if text_col in keep else [F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body")]
    row = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    rows = docs.select(row, F.coalesce(stratum, F.lit("")).alias("stratum"), *body)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_count(text_col), f"row {rows.schema['row'].dataType.simpleString()}, stratum string, {counts}")


def base_failed() -> F.Column:
    """Under ten words, or more than a fifth of the words in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def step_of(rule: str) -> F.Column:
    """A rule's share in whole steps, from 0 to STEPS; a share over 1 counts as 1."""
    return F.least(F.lit(STEPS), F.floor(F.coalesce(F.expr(f"try_divide({RULES[rule].replace('/', ',')})"), F.lit(0)) * STEPS)).cast("int")


def at_most(successes: int, trials: int, chance: float) -> float:
    """P(X <= successes) for a binomial X, summed exactly in the log domain."""
    k = np.arange(successes + 1, dtype=float)
    steps = np.log(np.maximum(trials - k[:-1], 1e-300)) - np.log(k[1:]) + math.log(chance) - math.log1p(-chance)
    logs = trials * math.log1p(-chance) + np.append(0, np.cumsum(steps))
    return float(np.exp(logs - logs.max()).sum() * math.exp(logs.max())) if trials else 1.0


def certified_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> int:
    """The cutoff step to use, from counts of good and bad documents per step; STEPS rejects none."""
    total, best, gain = int(good.sum()), STEPS, 0
    for cutoff in range(STEPS - 1, -1, -1):
        lost, caught = int(good[cutoff + 1 :].sum()), int(bad[cutoff + 1 :].sum())
        if lost > risk * total or at_most(lost, total, risk) > level:
            break
        if caught - lost > gain:
            best, gain = cutoff, caught - lost
    return best


def learn_cutoffs(measured: DataFrame, risk: float = 0.01, level: float = 0.05) -> DataFrame:
    """(`stratum`, `rule`, `cutoff`) from measured rows with a `good` flag; null flags are left out."""
    steps = F.array(*(F.struct(F.lit(rule).alias("rule"), step_of(rule).alias("step")) for rule in RULES))
    counts = (
        measured.where(F.col("good").isNotNull() & ~base_failed())
        .select("stratum", "good", F.explode(steps).alias("at"))
        .groupBy("stratum", "at.rule", "at.step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    tests = counts.select("stratum").distinct().count() * len(RULES)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        good, bad = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
        good[group["step"]], bad[group["step"]] = group["good"], group["bad"]
        cutoff = certified_cutoff(good, bad, risk / len(RULES), level / tests)
        return pd.DataFrame({"stratum": group["stratum"][:1], "rule": group["rule"][:1], "cutoff": cutoff})

    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int")


def judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Measured rows with `base_failed` and `kept`; strata without cutoffs only have the base rules."""
    wide = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejected = F.lit(False)
    for rule in RULES:
        rejected |= step_of(rule) > F.coalesce(F.try_element_at("cutoffs", F.lit(rule)), F.lit(STEPS))
    failed = measured.withColumn("base_failed", base_failed())
    return failed.join(wide, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected).drop("cutoffs")


def marked(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured rows of labelled documents, `good` where no label says otherwise."""
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id")).agg((F.min("quality") == 1).alias("good"))
    return measured.withColumn("id", F.col("row.id")).join(marks, "id")


def id_counts(docs: DataFrame, id_col: str, text_col: str, stratum_col: str | None) -> DataFrame:
    """The measures of every row beside its id, stored for several readers."""
    columns = {"id": id_col, "body_text": text_col} | ({"part": stratum_col} if stratum_col else {})
    slim = docs.select(*(F.col(f"`{c}`").alias(name) for name, c in columns.items()))
    return staged(measure(slim, ["id"], "body_text", "part" if stratum_col else None), "quality-counts")


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    stratum_col: str | None = None, risk: float = 0.01, level: float = 0.05,
) -> DataFrame:
    """(`id`, `stratum`, COUNTS, `base_failed`, `kept`) for every row.

    `labels` holds (`doc_id`, `quality`), 1 for good and 0 for bad. All rules together reject at most
    `risk` of a stratum's good documents, with confidence 1 - `level` over all strata. Null texts count
    as empty, null strata as one stratum, and unlabelled strata are judged by the base rules alone.
    """
    slim = id_counts(docs, id_col, text_col, stratum_col)
    return judged(slim, learn_cutoffs(marked(slim, labels), risk, level)).select("row.id", "stratum", *COUNTS, "base_failed", "kept")


def keep_good(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    stratum_col: str | None = None, risk: float = 0.01, level: float = 0.05,
) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, unchanged."""
    slim = id_counts(docs, id_col, text_col, stratum_col)
    cutoffs = staged(learn_cutoffs(marked(slim, labels), risk, level), "quality-cutoffs")
    return judged(measure(docs, docs.columns, text_col, stratum_col), cutoffs).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the keep-or-drop verdict of every document."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    found = judge_quality(docs, labels, stratum_col="lang")
    return found.select(F.col("id").alias("doc_id"), *COUNTS[:5], "base_failed", "kept")
