"""Mixing sources to target weights with Sainte-Laguë quotas of equal-token blocks.

Each source gets a target number of words. The mix is dealt out as blocks of equally many words: the
next block goes to the source with the highest quotient target / (2 * blocks + 1). That rule only
ever adds blocks as the mix grows, so the blocks of each output shard are the difference between two
sizes of the mix. A source's documents stand in a seeded order; its blocks are read from the start of
that order, and start again from the front once every document is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshelf.llm.corpus import read_table, rows_of, staged, word_count

CYCLE = (5, 2, 1)
SEED = 17


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = CYCLE, repeats: int = 3) -> DataFrame:
    """A target number of words per source, from (`source`, `source_size`), one row per source.

    Sources in code-point order, null last, take the weights of `cycle` in turn and share the total
    size. No target exceeds `repeats` times its source's size; what is cut off goes to the other
    sources by weight. Sources are filled in the order in which they reach that bound.
    """
    everywhere = Window.partitionBy()
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.row_number().over(named) - 1) % len(cycle) + 1)
    bound = F.col("source_size") * repeats
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    after = by_bound.rowsBetween(0, Window.unboundedFollowing)
    whole_order = by_bound.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = (
        sizes.withColumn("weight", weight.cast("long"))
        .withColumn("bound", bound)
        .withColumn("left", F.sum("source_size").over(everywhere) - F.coalesce(F.sum("bound").over(before), F.lit(0)))
        .withColumn("share", F.col("left") / F.sum("weight").over(after))
        .withColumn("open", (F.col("share") * F.col("weight") < F.col("bound")).cast("int"))
        .withColumn("level", F.first(F.when(F.col("open") == 1, F.col("share")), ignorenulls=True).over(whole_order))
        .withColumn("opened", F.max("open").over(by_bound.rowsBetween(Window.unboundedPreceding, 0)))
    )
    target = F.when(F.col("opened") == 1, F.col("level") * F.col("weight")).otherwise(F.col("bound"))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def shard_quotas(targets: DataFrame, shards: int = 8, block_words: int = 16) -> DataFrame:
    """Per source, `ends`: its blocks in the first shard, the first two shards, and so on.

    A source's blocks differ from its exact share by at most 1/2 plus half its share of the mix per
    source, so only quotients in that band are ranked; all lower ones are surely taken.
    """
    everywhere = Window.partitionBy()
    total = F.sum("target").over(everywhere)
    sized = (
        targets.withColumn("part", F.when(total > 0, F.col("target") / total).otherwise(0.0))
        .withColumn("blocks", F.round(total / block_words).cast("long"))
        .withColumn("slack", F.ceil(1 + F.col("part") * F.count(F.lit(1)).over(everywhere)))
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("house", F.floor(F.col("blocks") * F.col("shard") / shards))
        .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("house") * F.col("part")) - F.col("slack")))
        .withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("sure") + 2 * F.col("slack") + 2)))
        .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1))
    )
    first = F.col("seat") == F.col("sure")
    house = Window.partitionBy("shard")
    ranked = sized.withColumn("open", F.col("house") - F.sum(F.when(first, F.col("sure"))).over(house)).withColumn(
        "rank", F.row_number().over(house.orderBy(F.desc("quotient"), F.col("source").isNull(), "source", "seat"))
    )
    won = (F.col("rank") <= F.col("open")) & (F.col("target") > 0)
    quotas = ranked.groupBy("source", "shard").agg((F.min("sure") + F.count_if(won)).alias("end"))
    ends = F.transform(F.array_sort(F.collect_list(F.struct("shard", "end"))), lambda x: x["end"])
    return quotas.groupBy("source").agg(ends.alias("ends"))


def seeded_place(seed: int, id_col: str, text_col: str) -> Column:
    """Where a document stands in the seeded order."""
    return F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("place")


def mix_sources(
    docs: DataFrame,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shards: int = 8,
    block_words: int = 16,
    repeats: int = 3,
    rows_per_bucket: int = 5_000,
) -> DataFrame:
    """What the mix takes of each document: (`id`, `size`, `source`, `source_size`, `target`, `taken`,
    `whole`, `part`, `shard`).

    A document is taken `whole` times in full, plus its first `part` words. Per source, at most one
    document is taken in part. `shard` is where its first copy starts, null where nothing is taken. A
    null text has no words. Equal rows are documents of their own.

    The seeded order is kept in buckets of about `rows_per_bucket` rows, so the running word count of
    a source that holds most of the corpus is still built by many tasks.
    """
    slim = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
        seeded_place(seed, id_col, text_col),
    )
    slim = staged(slim, "mix-sizes")
    buckets = max(1, slim.count() // rows_per_bucket)
    slim = slim.withColumn("bucket", F.pmod(F.shiftrightunsigned("place", 20), F.lit(buckets)))
    parts = slim.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = parts.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, repeats=repeats)
    plan = targets.join(
        shard_quotas(targets, shards, block_words).withColumnRenamed("source", "owner"),
        F.col("source").eqNullSafe(F.col("owner")),
    ).drop("owner")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    known = (
        starts.withColumnRenamed("source", "owner")
        .join(plan, F.col("owner").eqNullSafe(F.col("source")))
        .drop("owner", "bucket_size")
        .withColumnsRenamed({"source": "known_source", "bucket": "known_bucket"})
    )
    inside = Window.partitionBy("source", "bucket").orderBy("place", "id", "size")
    placed = slim.withColumn("before", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    joined = placed.join(
        known, F.col("source").eqNullSafe(F.col("known_source")) & (F.col("bucket") == F.col("known_bucket"))
    )
    start = F.col("bucket_start") + F.col("before")
    words = F.least(F.element_at("ends", -1) * block_words, F.col("source_size") * repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    rest = F.col("words") - F.col("whole") * F.col("source_size") - F.col("start")
    taken = F.col("whole") * F.col("size") + F.col("part")
    shard = F.size(F.filter("ends", lambda end: end * block_words <= F.col("start")))
    return (
        joined.withColumn("start", start)
        .withColumn("words", words)
        .withColumn("whole", whole.cast("long"))
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), rest)).cast("long"))
        .withColumn("taken", taken.cast("long"))
        .select("id", "size", "source", "source_size", "target", "taken", "whole", "part", "place",
                F.when(F.col("taken") > 0, shard).alias("shard"))
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its `count`-th word, with its white space unchanged."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.concat_ws("", F.slice(pieces, F.lit(1), count.cast("int")))


def take_mix(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source", seed: int = SEED, **options
) -> DataFrame:
    """The mixed corpus, with the columns of `docs`: a document appears as often as the mix takes it.

    The one document per source that is taken in part has its text cut behind the last word taken.
    Documents without words are in no block, so the mix does not take them. Rows may repeat ids or have
    none. Rows that agree in id and text stand together in the seeded order, and share what it takes of them.
    """
    mix = mix_sources(docs, seed, id_col, text_col, source_col, **options).where("taken > 0")
    mix = mix.groupBy("place", "size", F.struct("source").alias("source")).agg(F.max("whole").alias("whole"), F.sum("part").alias("parts"))
    text = F.col(f"`{text_col}`")
    source = F.struct(F.col(f"`{source_col}`").alias("source")).alias("source")
    rows = rows_of(docs, seeded_place(seed, id_col, text_col), word_count(text).alias("size"), source)
    equal = F.row_number().over(Window.partitionBy("place", "size", "source").orderBy("place")) - 1
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("parts") - F.col("equal") * F.col("size")))
    taken = rows.withColumn("equal", equal).join(mix, ["place", "size", "source"]).withColumn("part", part)
    counts = F.col("whole") + (F.col("part") > 0).cast("int")
    taken = taken.where(counts > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), counts)))
    body = F.col("row").getField(text_col)
    cut = (F.col("copy") > F.col("whole")) & (F.col("part") < F.col("size"))
    body = F.when(cut, first_words(body, F.col("part"))).otherwise(body)
    return taken.select(*(body.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target."""
    mix = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "shard")
