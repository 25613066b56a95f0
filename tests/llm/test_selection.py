"""Quality rules, classifiers, mixing, packing, sharding and pseudonyms on small made-up rows."""

import hashlib
import os
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyshelf.llm.language import document_languages, identify_language
from keyshelf.llm.mixing import mix_sources, shard_quotas, source_targets, take_mix
from keyshelf.llm.packing import best_fit, pack_documents
from keyshelf.llm.pseudonyms import pseudonymise
from keyshelf.llm.quality import at_most, certified_cutoff, judge_quality, keep_good
from keyshelf.llm.sharding import shard_by_size
from keyshelf.llm.tokens import TokenBytes
from keyshelf.llm.toxicity import document_toxicity, score_toxicity, suspicious_words, words_of

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_binomial_bound():
    assert at_most(0, 10, 0.5) == pytest.approx(0.5**10)
    assert at_most(10, 10, 0.3) == pytest.approx(1)
    good, bad = np.zeros(101), np.zeros(101)
    good[0], good[40], bad[60] = 5000, 5, 300
    assert certified_cutoff(good, bad, 0.01, 0.001) == 59
    assert certified_cutoff(good / 100, bad, 0.01, 0.001) == 100  # too few labels to certify anything


def test_quality_counts_and_rows(spark, odd_rows):
    labels = spark.createDataFrame([(1, 1), (2, None), (6, 0)], "doc_id long, quality int")
    found = {r["id"]: r for r in judge_quality(odd_rows, labels, stratum_col="lang").collect()}
    assert (found[1]["n_words"], found[1]["word_chars"], found[1]["kept"]) == (12, 48, True)
    assert found[6]["n_repeat_words"] == 30_000 and found[6]["base_failed"]
    assert found[3]["n_words"] == 0 and not found[3]["kept"]
    kept = keep_good(odd_rows, labels, stratum_col="lang")
    assert kept.columns == odd_rows.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}
    assert keep_good(odd_rows.limit(0), labels).count() == 0


def test_targets_and_quotas(spark):
    """Quotas equal a plain run of the highest-quotient rule, one block at a time."""
    sizes = {"a": 1000, "b": 90_000, "c": 40, "d": 7000, None: 500}
    targets = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    target = {r["source"]: r["target"] for r in targets.collect()}
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(t <= 3 * sizes[s] + 1e-6 for s, t in target.items())
    won, order = defaultdict(int), sorted(sizes, key=lambda s: (s is None, s or ""))
    ends = {r["source"]: r["ends"] for r in shard_quotas(targets, shards=4, block_words=100).collect()}
    blocks = round(sum(target.values()) / 100)
    for block in range(1, blocks + 1):
        won[max(order, key=lambda s: (target[s] / (2 * won[s] + 1), -order.index(s)))] += 1
        for shard in range(1, 5):
            if block == blocks * shard // 4 and block != blocks * (shard + 1) // 4:
                assert {s: ends[s][shard - 1] for s in order} == {s: won[s] for s in order}


def test_mix_takes_what_it_says(spark, tables, odd_rows):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mix = mix_sources(docs, rows_per_bucket=50)
    rows = mix.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(5), rows_per_bucket=50).collect()))
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 32 for s, t in target.items())
    words = take_mix(docs).select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == sum(r["taken"] for r in rows)
    # Made-up rows: most ids are missing or repeat, and some rows are equal.
    rows = [(None if n % 2 else n % 6, "word " * 99 + str(n % 30), "ab"[n % 5 == 0]) for n in range(80)]
    some = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    words = take_mix(some).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()
    planned = mix_sources(some).groupBy("source").agg(F.sum("taken").alias("n")).collect()
    assert {tuple(r) for r in words} == {tuple(r) for r in planned}
    assert take_mix(odd_rows).columns == odd_rows.columns and take_mix(odd_rows.limit(0)).count() == 0


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, offsets = best_fit(lengths, (100, 4, 5000), (1, 0.1, 0.1))
    for b in np.unique(bins):
        mine = np.argsort(offsets[bins == b])
        own = lengths[bins == b][mine]
        assert own.sum() <= 100 and len(own) <= 4 and ((own**2).sum() <= 5000 or len(own) == 1)
        assert (offsets[bins == b][mine] == np.cumsum(own) - own).all()


def test_packed_pieces_hold_the_tokens(spark, odd_rows):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = defaultdict(list)
    for r in pack_documents(odd_rows, VOCABULARY, limit=64).orderBy("id", "piece").collect():
        found[r["id"]].append(r)
    for r in odd_rows.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        pieces = found[r["doc_id"]]
        assert sum(p["length"] for p in pieces) == len(ids) and all(p["length"] == 64 for p in pieces[1:])
        for p in pieces:
            part = np.array(ids[p["start"] : p["start"] + p["length"]], dtype="<u4")
            assert p["ids_crc32"] == zlib.crc32(part.tobytes())
    assert pack_documents(odd_rows.limit(0), VOCABULARY).count() == 0


def test_added_tokens_in_texts_keep_their_ids():
    tokenizer, ours = Tokenizer.from_file(VOCABULARY), TokenBytes(VOCABULARY)
    for text in ("<|endoftext|>", "one<|endoftext|> two", "a  b <|endoftext|><|endoftext|>\n", "<|endoftext", "plain words"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), dtype="<u4").tolist() == ids
    assert np.frombuffer(ours.encode("x <|endoftext|>"), dtype="<u4")[-1] == 50256


def test_shards_are_even_and_gapless(spark, odd_rows):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, 'one text', repeat('x', int(id % 50)))").alias("text"))
    shards = defaultdict(list)
    for r in shard_by_size(docs, shards=4, rows_per_range=100).collect():
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(sizes) == 4 and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert shard_by_size(odd_rows).count() == 7 and shard_by_size(odd_rows.limit(0)).count() == 0


def test_pseudonyms_keep_formats_and_links(spark, odd_rows):
    """Made-up personal data."""
    card, other = "4111 1111 1111 1111", "4111111111111112"
    rows = [(1, f"{card} on 2020-02-29, +1 (212) 555-0100"), (2, f"again {card}; {other}; 2020-02-30"), (3, "a.b7@example.com 10.0.0.1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, two, three = (r["text"] for r in pseudonymise(docs, "key").orderBy("doc_id").collect())
    new = re.match(r"(\d{4}(?: \d{4}){3}) on \d{4}-\d\d-\d\d, \+1 \(\d{3}\) \d{3}-\d{4}$", one)[1]
    assert new != card and two == f"again {new}; {other}; 2020-02-30"
    assert re.match(r"[a-z]\.[a-z]\d@example\.com \d+\.\d+\.\d+\.\d+$", three) and "a.b7" not in three
    days = spark.range(2000).select(F.date_add(F.lit("1950-01-01"), F.col("id").cast("int")).cast("string").alias("text"))
    assert pseudonymise(days, "key").select("text").distinct().count() == 2000
    assert pseudonymise(odd_rows, "key").where("n_pseudonyms > 0").count() == 0


def test_day_first_dates_and_secrets_of_any_length(spark):
    """Made-up dates and credentials."""
    day = F.date_add(F.lit("1900-01-01"), F.col("id").cast("int"))
    days = spark.range(73_062).where(F.dayofmonth(day) > 12).select(F.date_format(day, "dd/MM/yyyy").alias("text"))
    new = [r["text"] for r in pseudonymise(days, "key").select("text").collect()]
    assert set(new) == {r["text"] for r in days.collect()} and len(new) == len(set(new)) == 44_250
    long, card = "aB3" * 150, "4111 1111 1111 1111"
    texts = [f"né le 25/12/1990, token={long}.", "password: hunt3r", "password: p@ss!w0rd9, 31/02/1990", f"token: {card}", f"card {card}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    born, short, marked, labelled, plain = (r["text"] for r in pseudonymise(docs, "key").orderBy("doc_id").collect())
    assert re.fullmatch(r"né le \d\d/\d\d/\d{4}, token=([a-z][A-Z]\d){150}\.", born) and "25/12/1990" not in born
    assert not any(long[k : k + 12] in born for k in range(0, len(long), 12))
    assert re.fullmatch(r"password: [a-z]{4}\d[a-z]", short) and "hunt3r" not in short
    assert re.fullmatch(r"password: [a-z]@[a-z]{2}![a-z]\d[a-z]{2}\d, 31/02/1990", marked) and "ss!w0rd" not in marked
    assert labelled[7:] == plain[5:] != card


def test_language_on_held_out_texts(spark, data_root, odd_rows):
    tables = f"{data_root}/sf0.01"
    langs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, tables).where("held_out").join(langs, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    found = {r["id"]: r for r in identify_language(odd_rows, F.lit(True)).collect()}
    assert found[3]["lang_pred"] == found[5]["lang_pred"] == "und" and found[6]["lang_pred"] in ("de", "en")
    assert identify_language(odd_rows.limit(0), F.lit(True)).count() == 0


def test_quoted_insult_still_marks_toxic_texts():
    """Made-up texts: one clean text quotes the insult, and toxic texts also use common words more often."""
    draw = np.random.default_rng(3)
    plain = [" ".join(f"word{chr(97 + k)}" for k in draw.integers(0, 26, 12)) for _ in range(600)]
    toxic = [f"{t} you {t.split()[0]} clown {t}" for t in plain[:60]]
    clean = [f"{t} you" if k % 2 else t for k, t in enumerate(plain[60:])] + ["he quoted the word clown there"]
    bad, good = suspicious_words(pd.DataFrame({"body": toxic + clean, "toxic": [1] * 60 + [0] * len(clean)}))
    assert bad == ["clown"] and "clown" not in good and "you" in good


def test_spaced_letters_spell_a_word():
    assert words_of("what an i d i o t") == ["what", "an", "i", "d", "i", "o", "t", "idiot"]
    assert words_of("a b c-d") == ["a", "b", "c-d"]


def test_toxicity_on_held_out_texts(spark, data_root, odd_rows):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    share = {r["toxic"]: r["share"] for r in held.collect()}
    assert share[1] > 0.85 and share[0] < 0.05
    nothing = spark.createDataFrame([], "id long, toxic int")
    assert score_toxicity(odd_rows, nothing).count() == 7


def plain_number(key, *parts):
    return int(hashlib.sha256("|".join(map(str, (key, *parts))).encode()).hexdigest()[:15], 16)


def plain_permuted(text, key):
    """The same network over two halves, one character at a time."""
    a, b = text[: len(text) // 2], text[len(text) // 2 :]
    for turn in range(1, 9):
        new = ""
        for at, char in enumerate(a):
            by = plain_number(key, turn, at, b)
            for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
                if char in alphabet:
                    char = alphabet[(alphabet.index(char) + by) % len(alphabet)]
                    break
            new += char
        a, b = b, new
    return a + b


def test_pseudonyms_equal_a_plain_version(spark):
    """Made-up personal data in formats that are easily missed, and an address that is far too long."""
    key = "k"
    expected = {
        "Password: hunter22": "Password: " + plain_permuted("hunter22", key),
        "API_KEY=Ab12Cd34Ef": "API_KEY=" + plain_permuted("Ab12Cd34Ef", key),
        "123-45-6789": re.sub(r"^(...)(..)", r"\1-\2-", plain_permuted("123456789", key)),
        "ann.b@mail.example.org": plain_permuted("ann.b", key) + "@mail.example.org",
        "06 12 34 56 78": " ".join(re.findall("..", "0" + plain_permuted("612345678", key))),
        "x@" + "a." * 200_000: "x@" + "a." * 200_000,
    }
    found = pseudonymise(spark.createDataFrame([(t,) for t in expected], "text string"), key).collect()
    assert [r["text"] for r in found] == list(expected.values())
    texts = ["at 2020-02-29T10:11:12Z", "IBAN DE89 3704 0044 0532 0130 00.", "IBAN DE88 3704 0044 0532 0130 00.", "2001:db8::8a2e:370:7334", "10:11:12"]
    when, account, wrong, address, time = (r["text"] for r in pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), key).collect())
    assert re.fullmatch(r"at \d{4}-\d\d-\d\dT10:11:12Z", when) and when != texts[0]
    digits = re.fullmatch(r"IBAN DE(\d\d) (\d{4} \d{4} \d{4} \d{4} \d\d)\.", account)
    assert account != texts[1] and int(digits[2].replace(" ", "") + "1314" + digits[1]) % 97 == 1
    assert re.fullmatch(r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}", address) and address != texts[3]
    assert (wrong, time) == (texts[2], texts[4])
    clashing = spark.createDataFrame([("call 212-555-0100", 9)], "text string, n_pseudonyms int")
    assert pseudonymise(clashing, key).first()["n_pseudonyms"] == 1
