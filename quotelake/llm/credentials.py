"""Secrets in texts, told apart by who else has them.

Patterns find candidates in every whole text: values assigned to a name such as ``password``, access
keys, long hexadecimal strings, tokens with a provider's prefix and private key headers.  A pattern
alone cannot tell a live credential from the example that everyone copies out of a manual.  The
corpus can: candidates are hashed, and for every hash the distinct repositories and owners that
have it are counted.  What several owners have is a shared example.  What one owner has, and what
looks drawn at random, is taken for live.  Texts that mention a live value outside any pattern, say
pasted into a log, are found by its hash and reported as ``reuse``.

Only hashes, lengths and counts of candidates are shuffled, never texts.  A value that a third of all
texts contain is reduced to one row per repository and owner before it is counted.

Offsets count code points, ends are exclusive.  Null and empty texts have no candidates.  A missing
repository or owner counts as one of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.tables import read_table, stored

NAMES = "(?i:password|passwd|secret|token|api_?key)"
# Kind: pattern, group that holds the value, shortest value.  In the order in which kinds are listed.
KINDS = {
    "assign": (NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
    "provider": (r"\b(?:gh[opsu]_[A-Za-z0-9]+|github_pat_\w+|xox[abprs]-[A-Za-z0-9-]+|AIza[\w-]+"
                 r"|[rs]k_live_[A-Za-z0-9]+|glpat-[\w-]+)", 0, 20),
    "private_key": ("-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "reuse": (r"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}", 0, 12),
}
BASE_KINDS = ["assign", "access", "hex"]
# Finds every text in which some pattern of KINDS can match.
ANY = "|".join([NAMES + r"""["']?\x20*[:=]""", "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}", "-----BEGIN",
                KINDS["provider"][0], KINDS["reuse"][0]])
SHARED_OWNERS = 3  # owners of a value that make it an example
MIN_LIVE_CHARS = 12
PLACEHOLDER = r"(?i)example|sample|dummy|change.?me|your.?|x{4}|1234|(.)\1{4}"


def matches(kind: str) -> Column:
    """All matches of a kind in ``text``: (kind, gap before it, length, value) in order.

    Splitting at the pattern gives the text between the matches, and with it their places.
    """
    pattern, group, _ = KINDS[kind]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else found
    gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(found))
    return F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value")),
                       lambda m: F.struct(F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"),
                                          F.length(m["found"]).alias("length"), m["value"].alias("value")))


def candidates(docs: DataFrame) -> DataFrame:
    """Spans of all kinds: __row, repository, owner, kind, start, end, value hash, looks_live."""
    texts = docs.where(F.col("text").rlike(ANY))
    every = F.flatten(F.array(*(matches(kind) for kind in KINDS)))
    # A text that is stored several times gives its matches once.
    found = (texts.select("__row", "repository", "owner", F.posexplode(every).alias("n", "match"))
             .dropDuplicates(["__row", "n"]))
    before = Window.partitionBy("__row", "match.kind").orderBy("n")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(before)
    value = F.col("match.value")
    least = F.create_map(*(F.lit(x) for kind, (_, _, n) in KINDS.items() for x in (kind, n)))
    looks_live = ((F.length(value) >= MIN_LIVE_CHARS) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
                  & ~value.rlike(PLACEHOLDER))
    return (found.select("*", end.alias("end")).where(F.length(value) >= least[F.col("match.kind")])
            .select("__row", "repository", "owner", F.col("match.kind").alias("kind"),
                    (F.col("end") - F.col("match.length")).alias("start"), "end",
                    F.unhex(F.sha2(value.cast("binary"), 256)).alias("value"),
                    looks_live.alias("looks_live")))


def ownership(spans: DataFrame) -> DataFrame:
    """(value, n_repositories, n_owners, status) for every value that a pattern names as a secret."""
    named = spans.where("kind NOT IN ('reuse', 'private_key')")
    holders = named.groupBy("value", "repository", "owner").agg(F.max("looks_live").alias("looks_live"))
    by_owner = holders.groupBy("value", "owner").agg(F.max("looks_live").alias("looks_live"))
    owners = by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"),
                                           F.max("looks_live").alias("looks_live"))
    repositories = (holders.groupBy("value", "repository").agg(F.lit(1).alias("one"))
                    .groupBy("value").agg(F.count("one").alias("n_repositories")))
    status = (F.when(F.col("n_owners") >= SHARED_OWNERS, "shared")
              .when(F.col("looks_live"), "live").otherwise("weak"))
    return repositories.join(owners, "value").select("value", "n_repositories", "n_owners",
                                                     status.alias("status"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per span.  ``docs``: __row (one value per text), text, repository, owner.

    Columns: __row, kind, start, end, n_repositories, n_owners, status.  Private key headers have
    no value to count and always count as live.
    """
    spans = stored(candidates(docs), "secret-candidates")
    owned = stored(ownership(spans), "secret-owners")
    # A value that a pattern has found at this place is no reuse of it.
    same_end = Window.partitionBy("__row", "end")
    judged = spans.join(owned, "value", "left").withColumn(
        "first", F.min(F.col("kind") == "reuse").over(same_end) | (F.col("kind") != "reuse"))
    return judged.where("first AND (kind <> 'reuse' OR status = 'live')").select(
        "__row", "kind", "start", "end", "n_repositories", "n_owners",
        F.when(F.col("kind") == "private_key", "live").otherwise(F.col("status")).alias("status"))


def listed(spans: Column) -> Column:
    """Ordered spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_report(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document: counts per base kind, a digest of the base spans, all spans, and how
    many of them are live or shared examples.

    ``repository`` and ``owner`` name the columns that say where a text belongs.  Repeated rows
    each get the same result; other columns are not read.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("__row"), "text",
                        F.col(repository).alias("repository"), F.col(owner).alias("owner"))
    order = F.create_map(*(F.lit(x) for n, kind in enumerate(KINDS) for x in (kind, n)))
    spans = find_secrets(keyed.drop("doc_id")).groupBy("__row").agg(F.array_sort(F.collect_list(F.struct(
        "start", order[F.col("kind")].alias("order"), "kind", "end", "status"))).alias("spans"))
    found = keyed.select("doc_id", "__row").join(spans, "__row", "left").withColumn(
        "spans", F.coalesce("spans", F.array()))

    def having(field: str, value: str) -> Column:
        return F.size(F.filter("spans", lambda s: s[field] == value)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *(having("kind", k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        having("status", "live").alias("n_live"),
                        having("status", "shared").alias("n_shared"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every stored document, its source being the owner."""
    return secrets_report(read_table(spark, tables_dir, "documents"))
