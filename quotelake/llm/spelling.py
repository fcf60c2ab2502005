"""Spelling variants: words of a corpus that differ by one letter, grouped around the common form.

Two words are near if exactly one letter is inserted, deleted or replaced between them.  They are
found by finite-state composition: an acceptor of the vocabulary, a transducer that copies its
input but for one edit, and the acceptor again.  Every path that the composition accepts is a pair
of near words.

The composition is cut into partitions by the state that its work starts from.  A near pair has
its edit in one half of the word and agrees in the rest, so words are grouped by the letters
outside each half; the groups are the arcs that leave the initial state.  A group with too many
letters is cut again, and its words grouped by more of their letters.  At the last cut a group
differs in two letters at most, so it is bounded by the alphabet, however many words the corpus
has.  Each group gets a minimised acceptor, in which equal endings are one state and compared once.

Words are runs of Latin letters, counted over all texts with A to Z in lower case.  Null texts,
empty texts and texts without letters have no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_OCCURRENCES = 5, 3
FORM_FACTOR = 2  # a word's form occurs at least this many times as often
END = "\0"  # closes every word, so that a letter added at the end stands before something
MAX_GROUP_LETTERS = 100_000
MAX_STATES = 200_000
LINKS_SCHEMA = "id long, n_near long, form_n long, form long"


class Acceptor:
    """Minimised acceptors of several word lists that share their states.

    A state is numbered after all that it leads to.  Its arcs are a dict letter -> (state, rank):
    of the words that the state accepts, in order, those of the arc start at the rank.
    """

    def __init__(self) -> None:
        self.known: dict = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.size: list[int] = []
        self.found: dict = {}

    def state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        """The one state with this ending and these arcs."""
        key = (final, *arcs)
        number = self.known.get(key)
        if number is None:
            number = self.known[key] = len(self.final)
            rank, ranked = int(final), {}
            for letter, target in arcs:
                ranked[letter] = (target, rank)
                rank += self.size[target]
            self.final.append(final)
            self.arcs.append(ranked)
            self.size.append(rank)
        return number

    def add(self, words: list[str]) -> int:
        """The initial state for a list of distinct words in order."""
        open_states: list[list] = [[False, []]]
        last = ""

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                done = self.state(*open_states.pop())
                open_states[-1][1].append((last[len(open_states) - 1], done))

        for word in words:
            same = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                same += 1
            close(same)
            open_states += [[False, []] for _ in range(len(word) - same)]
            open_states[-1][0] = True
            last = word
        close(0)
        return self.state(*open_states[0])

    def common(self, a: int, b: int, length: int, i: int, j: int) -> list[tuple[int, int]]:
        """Ranks, counted from i and j, of the words of this length that both states accept."""
        out, todo = [], [(a, b, length, i, j)]
        while todo:
            a, b, length, i, j = todo.pop()
            if not length:
                if self.final[a] and self.final[b]:
                    out.append((i, j))
                continue
            others = self.arcs[b]
            for letter, (target, rank) in self.arcs[a].items():
                if letter in others:
                    other, other_rank = others[letter]
                    todo.append((target, other, length - 1, i + rank, j + other_rank))
        return out

    def edits(self, state: int, length: int) -> list[tuple[int, int]]:
        """Pairs of accepted words whose first difference is here.

        The first word has this length.  The second has another letter here, or one more.
        """
        key = (state, length)
        out = self.found.get(key)
        if out is None:
            out, arcs = [], list(self.arcs[state].items())
            for n, (letter, (target, rank)) in enumerate(arcs):
                for _, (other, other_rank) in arcs[n + 1:]:
                    out += self.common(target, other, length - 1, rank, other_rank)
                after = self.arcs[target]
                for short, (other, other_rank) in arcs:
                    if short != letter and short in after:
                        longer, longer_rank = after[short]
                        out += self.common(other, longer, length - 1, other_rank, rank + longer_rank)
            self.found[key] = out
        return out

    def pairs(self, start: int, length: int) -> list[tuple[int, int]]:
        """Ranks of all near words of which the first has this length."""
        out, todo = [], [(start, length, 0)]
        while todo:
            state, length, rank = todo.pop()
            if length and self.size[state] > 1:
                out += [(rank + i, rank + j) for i, j in self.edits(state, length)]
                todo += [(target, length - 1, rank + more)
                         for target, more in self.arcs[state].values()]
        return out


def near_in_groups(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For rows in order of (key, middle): each word's near words of its group, summed up."""
    acceptor = Acceptor()

    def summed(group: pd.DataFrame, length: int) -> pd.DataFrame | None:
        nonlocal acceptor
        if len(acceptor.final) > MAX_STATES:
            acceptor = Acceptor()
        found = acceptor.pairs(acceptor.add(group["middle"].tolist()), length)
        if not found:
            return None
        ends = np.array(found, dtype=np.int64)
        word, near = np.concatenate([ends, ends[:, ::-1]]).T
        ids, counts = group["id"].to_numpy(), group["n"].to_numpy()
        best = np.lexsort((ids[near], -counts[near], word))
        word, near = word[best], near[best]
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        return pd.DataFrame({"id": ids[word[first]], "n_near": np.diff(np.append(first, word.size)),
                             "form_n": counts[near[first]], "form": ids[near[first]]})

    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame["key"].to_numpy()
        cuts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1) if len(keys) else [0]
        done = [summed(frame.iloc[a:b].reset_index(drop=True), int(frame["length"].iat[a]))
                for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
        rest = frame.iloc[cuts[-1]:]
        yield from (d for d in done if d is not None)
    if rest is not None and len(rest) > 1:
        last = summed(rest.reset_index(drop=True), int(rest["length"].iat[0]))
        if last is not None:
            yield last


def vocabulary(texts: DataFrame) -> DataFrame:
    """(id, word, n): the words that are long and frequent enough, numbered in their order."""
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
                        .alias("run")).where(F.length("run") >= MIN_LETTERS)
    counted = (runs.groupBy(F.translate("run", UPPER, LOWER).alias("word"))
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_OCCURRENCES))
    return stored(counted.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"),
                  "vocabulary")


def halves(rows: DataFrame) -> DataFrame:
    """Every row twice: with the first and with the second half of its places for the edit."""
    middle = F.ceil((F.col("start") + F.col("stop")) / 2).cast("int")
    return rows.withColumn("half", F.explode(F.array(
        F.struct(F.col("start"), middle.alias("stop")),
        F.struct(middle.alias("start"), F.col("stop"))))).select(
        "id", "word", "n", "longer", "half.start", "half.stop")


def outside() -> Column:
    """What near words share whose edit lies from ``start`` to before ``stop``."""
    return F.md5(F.concat_ws(
        END, F.length("word") - F.col("longer"), "start", "stop", F.substring("word", F.lit(1), F.col("start")),
        F.substring("word", F.col("stop") + F.col("longer") + 1, F.length("word"))).cast("binary"))


def grouped(words: DataFrame) -> DataFrame:
    """Words by the letters outside the part that holds the edit, in groups of bounded size."""
    closed = words.withColumn("word", F.concat("word", F.lit(END)))
    # Each word meets those of its own length and one more, then those of one less.
    rows = closed.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "*", F.lit(0).alias("start"), (F.length("word") - F.col("longer")).alias("stop"))
    small = None
    while True:
        rows = stored(halves(rows).withColumn("key", outside()), "word-groups")
        large = stored(rows.groupBy("key").agg(F.sum(F.col("stop") - F.col("start") + 1).alias("letters"),
                                               F.max(F.col("stop") - F.col("start")).alias("width"))
                       .where((F.col("letters") > MAX_GROUP_LETTERS) & (F.col("width") > 1))
                       .select("key"), "large-groups")
        if large.isEmpty():
            return rows if small is None else small.union(rows)
        kept = rows.join(large, "key", "left_anti").select(rows.columns)
        small = kept if small is None else small.union(kept)
        rows = rows.join(large, "key", "left_semi").drop("key")


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, form_n, form) for every word that has near words; form is the id of the one
    that occurs most, the first of these in order."""
    rows = grouped(words).select(
        "id", "n", "key", (F.col("stop") - F.col("start")).alias("length"),
        F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start") + F.col("longer"))
        .alias("middle"))
    found = (rows.repartition("key").sortWithinPartitions("key", "middle")
             .mapInPandas(near_in_groups, LINKS_SCHEMA))
    return found.groupBy("id").agg(
        F.sum("n_near").alias("n_near"),
        F.max(F.struct("form_n", (-F.col("form")).alias("form"))).alias("best")).select(
        "id", "n_near", "best.form_n", (-F.col("best.form")).alias("form"))


def roots(forms: DataFrame) -> DataFrame:
    """(id, root) for every word with a form (id, form, form_n), followed to the last one.

    Each form occurs at least twice as often as its word, so the longest chain is bounded by the
    largest count's logarithm, and each pass doubles the distance covered.
    """
    steps = forms.select("id", F.col("form").alias("root"))
    most = forms.agg(F.max("form_n")).first()[0]
    for _ in range(math.ceil(math.log2(math.log2(most or 1) + 1)) if most else 0):
        ahead = steps.select(F.col("id").alias("root"), F.col("root").alias("ahead"))
        steps = stored(steps.join(ahead, "root", "left")
                       .select("id", F.coalesce("ahead", "root").alias("root")), "roots")
    return steps


def spelling_variants(texts: DataFrame) -> DataFrame:
    """One row per word of the column ``text``: word, form, root, n, n_near, form_n.

    ``form`` is the near word that occurs most (of several, the first in code-point order), if it
    occurs at least twice as often; else null.  ``root`` follows the forms to the last one.
    """
    words = vocabulary(texts.select("text"))
    near = stored(near_words(words), "near-words")
    forms = stored(near.join(words.select("id", "n"), "id")
                   .where(F.col("form_n") >= FORM_FACTOR * F.col("n")).select("id", "form", "form_n"), "forms")
    spelt = forms.join(roots(forms), "id")
    for column in ("form", "root"):
        spelt = spelt.join(words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word")),
                           column)
    return (words.join(near.select("id", "n_near"), "id", "left")
            .join(spelt.select("id", "form_word", "root_word", "form_n"), "id", "left")
            .select("word", F.col("form_word").alias("form"),
                    F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
