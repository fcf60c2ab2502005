"""BPE against the tokenizers library, and the law of jump consistent hashing."""

import hashlib
import subprocess
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm import bpe, sharding

# Made-up texts around the places where splitting into words could go wrong.
TEXTS = [None, "", "   ", "a  b", "a   b ", "a \n b\n\n  c  ", " a", "don't  's it's", "\0 a \0 b",
         "x  <|endoftext|>  y <|endoftext|>", "a\x1c b \x85  c", "ñ　 b 　 c", "a\n \nb",
         "naïve Straße 12345 !!", "word " * 5000]


def test_ids_and_decoded_text_match_the_library(spark):
    library = Tokenizer.from_str(bpe.read_vocabulary())
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, None, "x"), (None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = {(r.doc_id, r.ids_sha256): r for r in bpe.token_digests(docs, bpe.read_vocabulary())
           .collect()}
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = got[doc_id, hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()]
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_the_word_table_is_bounded_and_changes_no_ids(spark, monkeypatch):
    # The last text has no spaces: one long word, which no table holds.
    texts = ["the cat sat on the mat", "the dog sat", None, "\u4e2d\u6587" * 3000, "\u4e2d\u6587" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = bpe.read_vocabulary()
    words = bpe.recurring_words(docs, vocabulary)
    assert {r.word: r.n for r in words.collect()} == {"the": 2, " sat": 2}
    whole = bpe.WordTable(bpe.word_encoder(vocabulary), bpe.most_frequent(words))
    assert set(whole) == {"the", " sat"}
    assert not bpe.WordTable(bpe.word_encoder(vocabulary), bpe.most_frequent(words, 5))
    expected = bpe.encode_texts(docs, vocabulary).collect()
    monkeypatch.setattr(bpe.most_frequent, "__defaults__", (0,))
    assert bpe.encode_texts(docs, vocabulary).collect() == expected


def test_workers_load_neither_pandas_nor_the_tokenizers_library():
    # A process of its own, as a Python worker is; either library would take a third of its memory.
    code = ("import sys; from quotelake.llm import bpe; v = bpe.read_vocabulary(); "
            "assert bpe.word_encoder(v).merge('the'); assert len(bpe.piece_table(v)) > 256; "
            "sys.exit(str({'pandas', 'tokenizers'} & set(sys.modules)))")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True)
    assert done.stderr.strip() == "set()"


def test_encoding_also_decodes_in_the_same_pass(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    vocabulary = bpe.read_vocabulary()
    both = bpe.encode_texts(docs, vocabulary, decoded="decoded")
    rows = both.select("text", "decoded", bpe.decoder(spark, vocabulary)("token_ids").alias("later")).collect()
    assert len(rows) == len(TEXTS) and all((r.text or "") == r.decoded == r.later for r in rows)
    plan = bpe.token_digests(docs, vocabulary)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_no_documents_give_no_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(docs, bpe.read_vocabulary()).count() == 0


def test_appending_a_shard_moves_rows_only_into_it():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 50_000)
    for n in (1, 7, 24):
        before, after = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        moved = before != after
        assert set(after[moved]) == {n}
        assert abs(moved.mean() - 1 / (n + 1)) < 0.01
        assert before.min() == 0 and before.max() == n - 1


def test_slots_are_gapless_with_repeats_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 50)
    rows = [(i % 700, f"text {i % 700}") for i in range(1000)] + [(None, None)] * 30 + [(5, "é")] * 90
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard_listing(docs, 4).collect()
    assert len(got) == len(rows)
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {(r.size, r.text_crc32) for r in got if r.doc_id is None} == {(8, 0)}
    assert (10, zlib.crc32("é".encode())) in {(r.size, r.text_crc32) for r in got}
    assert all(r.grown_shard in (r.shard, 4) for r in got)


def test_at_least_one_shard():
    with pytest.raises(ValueError):
        sharding.shard_of(None, 0)
