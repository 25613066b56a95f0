"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike when they share subsequences of three characters, each weighted less the wider it
is spread, so a character put into an insult costs little. The kernel is approximated by Nystroem
landmarks. Its decision is linear in the subsequence weights, so a trained model is one table of
subsequence weights, and a word is scored without comparing it with the landmarks again.

Training looks at sentences: words that occur in several different sentences of toxic documents and
far more rarely in clean ones are the positive examples, and the other words of clean sentences are the
negative ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.corpus import read_table
from keyshelf.llm.language import held_out
from keyshelf.llm.shingles import mix

SIZE = 1 << 16
REACH = 5
DECAY = 0.6
PICKS = [(0, *p) for p in combinations(range(1, REACH), 2)]
WORD = re.compile(r"[^\W\d_](?:[^\s]*[^\W\d_])?")
SPACED = re.compile(r"(?<!\S)[^\W\d_](?:\s+[^\W\d_]){2,}(?!\S)")
SENTENCE = re.compile(r"[.!?\n]+")


def words_of(text: str) -> list[str]:
    """The words of a text; three or more single letters in a row also count as the word that they spell."""
    return WORD.findall(text) + ["".join(run.split()) for run in SPACED.findall(text)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, feature, weight) of every three-character subsequence within REACH characters.

    Words are padded at both ends. Weights are scaled by the norm that a word of that length has when
    no subsequence repeats.
    """
    padded = ["^" + w + "$$" for w in words]
    lengths = np.array([len(p) for p in padded], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    found = []
    for pick in PICKS:
        last = len(codes) - pick[2]
        if last <= 0:
            continue
        inside = np.flatnonzero(owner[:last] == owner[pick[2] :])
        key = np.zeros(len(inside), dtype=np.uint64)
        for step in pick:
            key = key * np.uint64(0x2545F491) + codes[inside + step]
        feature = (mix(key) >> np.uint64(48)).astype(np.int64)
        found.append((owner[inside], feature, np.full(len(inside), DECAY ** (pick[2] - 2), dtype=np.float32)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    at, feature, weight = (np.concatenate(x) for x in zip(*found))
    norms = np.sqrt(np.bincount(at, np.square(weight), minlength=len(words)))
    return at, feature, (weight / norms[at]).astype(np.float32)


def kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of words against landmark rows of subsequence weights."""
    at, feature, weight = subsequences(words)
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for k, landmark in enumerate(landmarks):
        out[:, k] = np.bincount(at, weight * landmark[feature], minlength=len(words))
    return out


def fit_words(positive: list[str], negative: list[str], landmarks: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """The subsequence weights and offset of a squared-hinge machine over Nystroem features.

    Newton steps on the examples inside the margin reach the optimum in a few rounds.
    """
    words, signs = positive + negative, np.array([1.0] * len(positive) + [-1.0] * len(negative))
    half = landmarks // 2
    chosen = positive[:half] + negative[: landmarks - min(len(positive), half)]
    at, feature, weight = subsequences(chosen)
    rows = np.zeros((len(chosen), SIZE), dtype=np.float32)
    np.add.at(rows, (at, feature), weight)
    values, vectors = np.linalg.eigh(rows @ rows.T)
    keep = values > 1e-3
    projection = vectors[:, keep] / np.sqrt(values[keep])
    x = np.column_stack([kernel(words, rows) @ projection, np.ones(len(words))])
    cost = np.where(signs > 0, 1 / max(len(positive), 1), 1 / max(len(negative), 1))
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(15):
        inside = signs * (x @ w) < 1
        part = x[inside] * cost[inside, None]
        w = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ signs[inside])
    return (rows.T @ (projection @ w[:-1])).astype(np.float32), float(w[-1])


def fit_hardest(positive: list[str], negative: list[str], rounds: int = 3, size: int = 3000) -> tuple[np.ndarray, float]:
    """Fit on spread negatives first, then add those that the machine takes for positive."""
    used = negative[:size] + negative[size :: max(1, len(negative) // size)]
    weights, bias = fit_words(positive, used)
    for _ in range(rounds - 1):
        margins: dict[str, float] = {}
        text_margins([" ".join(negative)], weights, bias, margins)
        used = list(dict.fromkeys(sorted(margins, key=lambda w: (-margins[w], w))[:size] + used))
        weights, bias = fit_words(positive, used)
    return weights, bias


def text_margins(texts: list[str], weights: np.ndarray, bias: float, known: dict[str, float]) -> np.ndarray:
    """Per text, the highest decision value of a word; -5 for a text without words."""
    words = [set(words_of(t.lower())) for t in texts]
    fresh = [w for w in set().union(*words) if w not in known] if words else []
    if len(known) > 300_000:
        known.clear()
        fresh = list(set().union(*words))
    for k in range(0, len(fresh), 20_000):
        part = fresh[k : k + 20_000]
        at, feature, weight = subsequences(part)
        known.update(zip(part, (np.bincount(at, weight * weights[feature], minlength=len(part)) + bias).tolist()))
    return np.array([max(map(known.__getitem__, w), default=-5.0) for w in words])


def marks_toxic(toxic: int, n_toxic: int, clean: int, n_clean: int) -> bool:
    """Whether a word in so many of the toxic and clean texts belongs to the toxic ones.

    Where clean texts hold it too, its smoothed odds must be eight times as high in toxic texts, and
    higher by more than five standard errors: texts on one subject share many words, so fewer prove little.
    """
    if not clean:
        return True
    odds = math.log((toxic + 0.5) / (n_toxic - toxic + 0.5)) - math.log((clean + 0.5) / (n_clean - clean + 0.5))
    return odds > max(math.log(8), 5 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))


def suspicious_words(sample: pd.DataFrame, at_least: int = 2) -> tuple[list[str], list[str]]:
    """Words that mark toxic texts, and words of clean ones, from (`body`, `toxic`).

    A marking word occurs in no clean text, or so much more often in toxic ones that a few quotations or
    wrong labels explain the rest; it is no example of a clean word then. First come those behind so many different words of
    toxic texts that chance would not bring a single word that far; counting neighbours keeps out words
    that copies of one text repeat. Then words are picked one by one, each time the word in the
    most toxic texts that no earlier word explains.
    """
    clean, clean_texts, texts, behind = Counter(), Counter(), [], {}
    for body, label in zip(sample["body"], sample["toxic"]):
        sentences = [words_of(s) for s in dict.fromkeys(SENTENCE.split(body.lower()))]
        if label:
            texts.append(set().union(*sentences))
            for words in sentences:
                for before, word in zip(["", *words], words):
                    behind.setdefault(word, []).append(before)
        else:
            clean_texts.update(set().union(*sentences))
            for words in sentences:
                clean.update(set(words))
    # Copies of one text repeat a word behind the same neighbour and count once.
    toxic_texts = {w: min(n, len(set(behind[w]))) for w, n in Counter(w for words in texts for w in words).items()}
    n_toxic, n_clean = len(texts), len(sample) - len(texts)
    marking = {w for w, n in toxic_texts.items() if len(w) > 2 and marks_toxic(n, n_toxic, clean_texts[w], n_clean)}
    texts = [words & marking for words in texts]
    clean = Counter({w: n for w, n in clean.items() if w not in marking})
    left, picked = Counter(w for words in texts for w in words), []
    holders: dict[str, list[int]] = {}
    for i, words in enumerate(texts):
        for w in words:
            holders.setdefault(w, []).append(i)
    share = min(0.9, sum(map(len, texts)) / max(1, sum(map(len, texts)) + sum(clean.values())) + 0.1)
    sure = math.log(len(left) + 2) / -math.log(share)
    covered: set[int] = set()
    for word in list(left):
        if len(different := set(behind[word])) >= max(sure, 0.5 * len(behind[word])) and different:
            picked.append(word)
            covered.update(holders[word])
    picked.sort(key=lambda w: (-len(holders[w]), w))
    for i in covered:
        left.subtract(texts[i])
    while left:
        word = max(left, key=lambda w: (left[w], w))
        if left[word] < at_least:
            break
        picked.append(word)
        for i in set(holders[word]) - covered:
            covered.add(i)
            left.subtract(texts[i])
    return picked, [w for w, _ in clean.most_common()]


def labelled_sample(texts: DataFrame, marks: DataFrame, per_label: int, seed: int = 23) -> pd.DataFrame:
    """(`body`, `toxic`) of about `per_label` different texts of each label, drawn from all labelled ones.

    Only ids and text hashes are matched with the labels. The texts of the chosen documents are read
    afterwards, so whole texts are never shuffled, and copies of one text count once.
    """
    hashed = texts.withColumn("hash", F.xxhash64(F.lit(seed), "body"))
    labelled = hashed.select("id", "hash").join(marks, "id").groupBy("hash", "toxic").agg(F.min("id").alias("id"))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    draw = F.pmod("hash", F.lit(1 << 30)) / F.lit(float(1 << 30))
    chance = F.when(F.col("toxic") == 1, per_label / sizes.get(1, 1)).otherwise(per_label / sizes.get(0, 1))
    chosen = F.broadcast(labelled.where(draw < chance))
    found = hashed.join(chosen, ["id", "hash"]).groupBy("hash", "toxic").agg(F.first("body").alias("body"))
    return found.toPandas().sort_values(["hash", "toxic"], ignore_index=True)


def train(sample: pd.DataFrame) -> tuple[np.ndarray, float, float, float]:
    """Subsequence weights, offset, and the slope and middle of the score curve, from (`body`, `toxic`)."""
    if sample["toxic"].nunique() < 2:
        return np.zeros(SIZE, np.float32), 1.0 if (sample["toxic"] == 1).any() else -1.0, 4.0, 0.0
    bad, good = suspicious_words(sample)
    if not bad:
        return np.zeros(SIZE, np.float32), -1.0, 4.0, 0.0
    weights, bias = fit_hardest(bad, good)
    margins = text_margins(sample["body"].tolist(), weights, bias, {})
    labels = sample["toxic"].to_numpy()
    cuts = np.unique(margins)
    middles = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    wrong = [((margins >= c) != labels).sum() for c in middles]
    best = np.flatnonzero(np.array(wrong) == min(wrong))
    return weights, bias, 4.0, float(middles[best[len(best) // 2]])


def score_toxicity(
    docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = 2000
) -> DataFrame:
    """(`id`, `score`) for every row, learnt from the rows that `marks` labels as (`id`, `toxic`).

    Training takes a bounded sample of about `per_label` different texts of each label. A null or empty
    text scores near 0. Without labels of both kinds, all texts score alike.
    """
    body = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), body)
    weights, bias, slope, middle = train(labelled_sample(texts, marks, per_label))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts = batch.column("body").to_pylist()
            found = [text_margins(texts[k : k + 200], weights, bias, known) for k in range(0, len(texts), 200)]
            margins = np.concatenate(found) if found else np.zeros(0)
            score = 1 / (1 + np.exp(-np.clip(slope * (margins - middle), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"), 5, 0))
    # A document with several labels has the highest.
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    found = score_toxicity(docs, marks)
    return found.select(
        F.col("id").alias("doc_id"), held_out(F.col("id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
