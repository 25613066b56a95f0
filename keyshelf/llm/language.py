"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are lower-cased and described by hashed runs of one to three characters, weighted by TF-IDF and
scaled to unit length. Document frequencies come from every training document. The classifier is fitted
by follow-the-regularised-leader with elastic-net penalties, which sets the weights of unhelpful
n-grams to exactly zero, on a bounded sample; a temperature fitted on rows kept out of that sample's
training part turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf.llm.corpus import read_table
from keyshelf.llm.shingles import mix

SIZE = 1 << 13
ORDERS = (1, 2, 3)
BLOCK = 1 << 20
UNKNOWN = "und"


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Hashed n-gram counts, one row per text."""
    texts = [t.lower() for t in texts]
    counts = np.zeros(len(texts) * SIZE, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    for order in ORDERS:
        last = len(codes) - order + 1
        if last <= 0:
            break
        key = np.full(last, order, dtype=np.uint64)
        for j in range(order):
            key = key * np.uint64(0x1F123BB5) + codes[j : j + last]
        inside = owner[:last] == owner[order - 1 :]
        slot = (mix(key) >> np.uint64(51)).astype(np.int64) + owner[:last] * SIZE
        counts += np.bincount(slot[inside], minlength=len(counts))
    return counts.reshape(len(texts), SIZE)


def blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of a column of texts, in blocks of bounded length that keep each text whole."""
    held: list[str] = []
    for text in texts:
        held.append(text.as_py())
        if len(held) == 64 or sum(map(len, held)) > BLOCK:
            yield ngram_counts(held)
            held = []
    if held:
        yield ngram_counts(held)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts contain each hashed n-gram, over a whole column `body`, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE + 1, dtype=np.int64)
        for batch in batches:
            for counts in blocks(batch.column("body")):
                total[:SIZE] += (counts > 0).sum(axis=0)
                total[SIZE] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1)), pa.array(total)], ["slot", "texts"])

    rows = texts.select("body").mapInArrow(count, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    found = np.zeros(SIZE + 1, dtype=np.int64)
    for slot, n in rows.collect():
        found[slot] = n
    return found[:SIZE], int(found[SIZE])


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length."""
    rows = (np.log1p(counts) * idf).astype(np.float32)
    return rows / np.maximum(np.sqrt(np.square(rows).sum(axis=1, keepdims=True)), 1e-9)


def softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit_ftrl(
    rows: np.ndarray, labels: np.ndarray, classes: int, epochs: int = 12, batch: int = 16,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 3,
) -> np.ndarray:
    """Weights of a multinomial logistic regression, one column per class."""
    z, n = np.zeros((rows.shape[1], classes)), np.zeros((rows.shape[1], classes))

    def weights() -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    truth = np.eye(classes)[labels]
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // batch)):
            w = weights()
            gradient = rows[part].T @ (softmax(rows[part] @ w) - truth[part])
            grown = n + np.square(gradient)
            z += gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            n = grown
    return weights()


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores with the lowest log loss on rows that were not trained on."""
    options = np.geomspace(0.02, 10, 80)
    if not len(labels):
        return 1.0
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def train(texts: DataFrame, per_language: int = 400, seed: int = 11) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, the n-gram weights and the fitted model from (`body`, `lang`) rows.

    About `per_language` rows of each language are drawn for fitting; a language with fewer gives all.
    """
    frequency, total = document_frequencies(texts)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], idf, np.zeros((SIZE, 0))
    chance = F.create_map(*[F.lit(v) for n in names for v in (n, min(1.0, per_language / sizes[n]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "body"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = texts.where(draw < F.element_at(chance, F.col("lang"))).mapInArrow(_features(idf), "row binary, lang string").toPandas()
    rows = np.array([np.frombuffer(r, dtype=np.float16) for r in sample["row"]], dtype=np.float32).reshape(-1, SIZE)
    labels = sample["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(dtype=np.int64)
    held = np.arange(len(rows)) % 5 == 0
    model = fit_ftrl(rows[~held], labels[~held], len(names))
    return names, idf, model / fit_temperature(rows[held] @ model, labels[held])


def _features(idf: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for counts in blocks(batch.column("body")) for r in weighted(counts, idf).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("lang")], ["row", "lang"])

    return run


def predict(texts: DataFrame, names: list[str], idf: np.ndarray, model: np.ndarray) -> DataFrame:
    """(`id`, `lang_pred`, `score`) from (`id`, `body`); a text without letters is `und` with score 0."""
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [softmax(weighted(c, idf) @ model) for c in blocks(batch.column("body"))]
            shares = np.concatenate(found) if found else np.zeros((0, len(names)))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            best = [names[i] if ok else UNKNOWN for i, ok in zip(shares.argmax(axis=1), lettered)]
            score = np.where(lettered, shares.max(axis=1), 0.0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    if not names:
        return texts.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.withColumn("lettered", F.col("body").rlike(r"\p{L}")).mapInArrow(
        run, f"id {id_type}, lang_pred string, score double"
    )


def identify_language(
    docs: DataFrame, trainable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 400,
) -> DataFrame:
    """(`id`, `lang_pred`, `score`) for every row, learnt from labelled rows where `trainable` is true.

    Null and empty texts, and texts without letters, are `und`. Without any labelled text, all are.
    """
    body = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("body")
    known = docs.where(trainable & F.col(f"`{lang_col}`").isNotNull() & F.col(f"`{text_col}`").rlike(r"\p{L}"))
    names, idf, model = train(known.select(body, F.col(f"`{lang_col}`").alias("lang")), per_language)
    return predict(docs.select(F.col(f"`{id_col}`").alias("id"), body), names, idf, model)


def held_out(id_col: Column, parts: int, part: int) -> Column:
    """True for one of `parts` portions of the ids, by checksum."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs, ~held_out(F.col("doc_id"), 4, 2))
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 4, 2).alias("held_out"), "lang_pred", "score")
