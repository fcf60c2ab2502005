"""Byte-level BPE encoding and decoding of whole texts.

Spark splits all texts into words and counts the distinct ones.  Words that occur more than once go
into a table, the most frequent first and up to ``TABLE_BYTES``, and each is run through the merges
once.  The table is broadcast, and texts are encoded by looking their words up in it and joining
the ids in word order.  Words outside the table are merged where they stand, with the same ids.
Decoding looks each id up in the vocabulary's id-to-piece table and joins the pieces.

Ids are packed as little-endian unsigned 32-bit integers in one binary value per text, the
layout of token files on disk.  A null text reads as empty and gives no ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from quotelake.llm.tables import read_table, stored

VOCABULARY = "byte_bpe_50k.json"
TABLE_BYTES = 16 << 20     # words and ids in the broadcast table; a worker needs ten times as much
LONGEST_WORD = 50          # characters; longer words, such as texts without spaces, rarely recur
TEXTS_AT_ONCE = 200        # texts whose ids are handed on together

# How byte-level BPE parts a text before merging: contractions, letters, digits, other marks
# (each with one space in front) and white space.
WORD_PARTS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
              r"|\s+(?!\S)|\s+")
# White space for any regular-expression engine, and characters that only some count as such.
SPACE = r"\s\x1c-\x1f\x85\u180e\u200b\ufeff"
# A space may be cut off in front if its run of white space begins or ends with it.
CUT = re.compile(rf"(?<![{SPACE}]) | (?![{SPACE}]|\Z)")
INNER_SPACE = re.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")


class WordEncoder:
    """Splits texts into words and encodes them, with the help of a table of known words."""

    def __init__(self, tokenizer_json: str):
        special = added_tokens(json.loads(tokenizer_json))
        ranks = {p: i for i, p in enumerate(piece_table(tokenizer_json))
                 if i not in special.values()}
        # Faster on single words than the library that wrote the vocabulary file, same ids.
        self.merges = tiktoken.Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=ranks,
                                        special_tokens={})
        self.special = {s: array("I", [i]).tobytes() for s, i in special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def words(self, text: str) -> list[str]:
        """Pieces of the text that the merges never cross; all but the first begin with a space."""
        if "\0" in text or INNER_SPACE.search(text):
            cuts = [m.start() for m in CUT.finditer(text)]
            edges = [0, *cuts, len(text)]
            return [text[a:b] for a, b in zip(edges, edges[1:])]
        return text.replace(" ", "\0 ").split("\0")

    def split(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return self.words(text)
        found = []
        for part in self.at_special.split(text):
            found += [part] if part in self.special else self.words(part)
        return found

    def merge(self, word: str) -> bytes:
        return self.special.get(word) or array("I", self.merges.encode_ordinary(word)).tobytes()


class WordTable(dict):
    """Ids by word.  Words that it does not hold are merged each time, so it never grows."""

    def __init__(self, encoder: WordEncoder, known: bytes):
        rows = pa.ipc.open_stream(known).read_all()
        super().__init__(zip(rows.column("word").to_pylist(), rows.column("ids").to_pylist()))
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        return self.encoder.merge(word)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.encoder.split(text)))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


@lru_cache(maxsize=1)
def word_table(tokenizer_json: str, known: bytes) -> WordTable:
    return WordTable(word_encoder(tokenizer_json), known)


def added_tokens(vocabulary: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in vocabulary["added_tokens"]}


@lru_cache(maxsize=1)
def piece_table(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id.  Byte-level vocabularies write each byte as one printable
    character: printable Latin-1 bytes as themselves, the others as U+0100 onwards, in order.
    They are read from the file itself: a tokenizer built from it would stay in every worker's memory."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(kept)]
    byte_of = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer_json)
    ids = vocabulary["model"]["vocab"] | added_tokens(vocabulary)
    pieces = [b""] * (max(ids.values()) + 1)
    for p, i in ids.items():
        pieces[i] = bytes(map(byte_of.__getitem__, p)) if all(c in byte_of for c in p) else p.encode()
    return pieces


def read_vocabulary(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text, from a folder that defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name),
              encoding="utf-8") as f:
        return f.read()


def recurring_words(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """The distinct words that occur more than once in all texts: word, n, ids."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_table.cache_clear()  # a worker may still hold the table of texts that it encoded before
        split = word_encoder(vocabulary.value).split
        for batch in batches:
            # One text at a time leaves Arrow's memory, not all of the batch.
            words = Counter(chain.from_iterable(split(t.as_py()) for t in batch.column(0) if t.is_valid))
            kept = [w for w in words if len(w) <= LONGEST_WORD]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.string()), pa.array(map(words.__getitem__, kept), pa.int64())],
                ["word", "n"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        for batch in batches:
            ids = pa.array(map(encoder.merge, batch.column(0).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], ["word", "n", "ids"])

    counts = (docs.select(text).mapInArrow(count, "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    return counts.mapInArrow(merge, "word string, n long, ids binary")


def most_frequent(words: DataFrame, max_bytes: int = TABLE_BYTES) -> bytes:
    """The most frequent words with their ids, at most ``max_bytes`` of both, as an Arrow stream.

    Words are taken in classes of similar frequency; the first class that does not fit ends the table.
    """
    frequency = F.floor(8 * F.log2("n"))
    classes = words.groupBy(frequency.alias("class")).agg(
        F.sum(F.octet_length("word") + F.octet_length("ids")).alias("bytes")).collect()
    least, left = float("inf"), max_bytes
    for row in sorted(classes, key=lambda r: -r["class"]):
        left -= row["bytes"]
        if left < 0:
            break
        least = row["class"]
    rows = words.where(frequency >= F.lit(least)).select("word", "ids").toArrow()
    stream = pa.BufferOutputStream()
    # Workers keep the stream beside the table that they make of it.
    with pa.ipc.new_stream(stream, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(rows)
    return stream.getvalue().to_pybytes()


def decode_ids(packed: bytes, pieces: list[bytes]) -> str:
    """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(packed, dtype="<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text",
                 ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """All columns of ``docs`` with the packed ids of ``text`` in column ``ids``.

    With ``decoded``, a column of that name has the text that the ids decode to.  This takes half the
    Python workers, and their memory, of a ``decoder`` after the encoding.
    Columns that already have these names are replaced.  Rows are kept one for one.  The call itself reads all
    texts once, to build the table of words; the result reads them again.
    """
    context = docs.sparkSession.sparkContext
    known = context.broadcast(most_frequent(stored(recurring_words(docs, tokenizer_json, text), "words")))
    vocabulary = context.broadcast(tokenizer_json)
    kept = docs.select([c for c in docs.columns if c not in (ids, decoded)])
    at = kept.columns.index(text)
    added = StructType([StructField(ids, BinaryType()), *([StructField(decoded, StringType())] if decoded else [])])
    names = [*kept.columns, *added.names]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(vocabulary.value, known.value)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                packed = [table.encode(t or "") for t in part.column(at).to_pylist()]
                found = [pa.array(packed, pa.binary())]
                if decoded:
                    pieces = piece_table(vocabulary.value)
                    found.append(pa.array((decode_ids(p, pieces) for p in packed), pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names)

    return kept.mapInArrow(encode, StructType([*kept.schema.fields, *added]))


def decoder(spark: SparkSession, tokenizer_json: str) -> Callable:
    """A column function from packed ids to text; bytes that are no UTF-8 become U+FFFD."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        pieces = piece_table(vocabulary.value)
        return pa.array((decode_ids(x.as_py() or b"", pieces) for x in packed), pa.string())

    return decode


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document: its number of tokens and digests of the ids and of the decoded text."""
    return (encode_texts(docs.select("doc_id", "text"), tokenizer_json, decoded="decoded")
            .select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document of the stored table."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_vocabulary())
