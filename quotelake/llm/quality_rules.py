"""Line-first cleaning: lines are judged one by one, then the document by what they leave.

A line is removed if it breaks the punctuation rule (marks or shouting instead of prose), the
navigation rule (menu entries between separators) or the boilerplate rule (site notices).  A
document that loses more than ``MAX_LOST`` of its characters is rejected, and so is one that
fails the base rules: fewer than ``MIN_WORDS`` words, or more than half of them repeated in
runs of three.  Words are separated by ASCII white space.  A null text has no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.3
SYMBOLS = "#*$%&|<>"
SEPARATORS = ("|", ">", "»", "•", "·")
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie|javascript"
    r"|lorem ipsum|subscribe to our|sign up for|click here|powered by", re.IGNORECASE)
NOTICE_WORDS = 8  # a line with more words than this for each notice it mentions is prose about them
RULES = ["punctuation", "navigation", "boilerplate"]

COLUMNS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint",
           "n_dup_lines": "bigint", "n_repeat_words": "bigint", "base_failed": "boolean",
           "kept": "boolean", "lost_share": "double", "clean_text": "string",
           **{f"lines_{r}": "bigint" for r in RULES}}
ARROW_TYPES = {"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(),
               "string": pa.string()}


def broken_rule(line: str, n_words: int) -> str | None:
    """The first rule that a line with words breaks."""
    separators = sum(line.count(f" {s} ") for s in SEPARATORS)
    if separators >= 2 and 4 * separators >= n_words:
        return "navigation"
    marks = sum(line.count(c) for c in SYMBOLS) + line.count("!!")
    if marks >= 3 and 4 * marks >= n_words:
        return "punctuation"
    if n_words <= NOTICE_WORDS * len(BOILERPLATE.findall(line)):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that occur at least twice, first occurrences included."""
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    if len(times) == len(runs):
        return 0
    total, covered = 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def judge(text: str | None) -> dict:
    """All measures of one text, and the text without the removed lines."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen: set[str] = set()
    kept_lines, removed, repeated, lost = [], Counter(), 0, 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "replace").split())
        if not n:
            kept_lines.append(line)
            continue
        repeated += line in seen
        seen.add(line)
        rule = broken_rule(line, n)
        if rule:
            removed[rule] += 1
            lost += len(line)
        else:
            kept_lines.append(line)
    n_repeat = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    share = lost / max(1, len(text))
    return {"n_words": len(words),
            "word_chars": len(text) - sum(text.count(c) for c in " \t\n\v\f\r"),
            "n_symbols": sum(text.count(c) for c in SYMBOLS), "n_dup_lines": repeated,
            "n_repeat_words": n_repeat, "base_failed": failed,
            "kept": not failed and share <= MAX_LOST, "lost_share": share,
            "clean_text": "\n".join(kept_lines), **{f"lines_{r}": removed[r] for r in RULES}}


def clean_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, the measures of its text and the cleaned text."""
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t) for t in batch.column(1).to_pylist()]
            measures = [pa.array([r[c] for r in rows], ARROW_TYPES[t]) for c, t in COLUMNS.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *measures], [key, *COLUMNS])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    return docs.select(key, text).mapInArrow(clean, schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored document; the cleaned texts are left out of the report."""
    return clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")
