import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from keyshelf.llm.pieces import PieceTable, decode_texts, encode_texts, piece_round_trip

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TABLE = PieceTable(MODEL, held=50)


def from_library(text):
    return SentencePieceProcessor(model_file=MODEL).encode(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab the▁  \n\t\x00é漢🙂<s>0x41"), max_size=40), max_size=5))
def test_joined_words_equal_whole_texts(texts):
    assert TABLE.by_word
    assert TABLE.encode(texts) == [TABLE._bytes(ids) for ids in TABLE.model.encode(texts)]


def test_encoding_and_decoding_of_odd_rows(spark, odd_rows):
    encoded = encode_texts(odd_rows, MODEL)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_rows.collect()}
    rows = decode_texts(encoded, MODEL).collect()
    assert {r["id"]: r["ids"] for r in rows} == {k: from_library(t) for k, t in texts.items()}
    assert {r["id"]: r["text"] for r in rows} == texts
    assert encode_texts(odd_rows.limit(0), MODEL).count() == 0


def test_round_trip_of_a_corpus(spark, odd_tables):
    found = piece_round_trip(spark, odd_tables)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    model = SentencePieceProcessor(model_file=MODEL)
    expected = set()
    for row in spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text").collect():
        ids = model.encode(row["text"] or "")
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), model.decode(ids)))
        expected.add((row["doc_id"], len(ids), *digests))
    assert {tuple(r) for r in found.collect()} == expected
