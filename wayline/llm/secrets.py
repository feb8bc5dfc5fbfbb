"""Secret scans with an incremental ledger of text blobs.

Every version of every document is addressed by the SHA-256 of its text. The ledger holds which
blobs were scanned under which version of the rules and what was found, so a later run scans only
blobs, or rules, that are new; findings are joined back to every document that holds the blob.
Everything here is DataFrame operations.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Credentials assigned to a name, access key ids, and long hexadecimal keys. A run of 20 or 24
# characters is part of the last two patterns: their matches always take a whole run.
RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
MASK = "[secret]"


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Changes whenever any rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def blob_of(text: Column) -> Column:
    """Content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Lengths of the rule's matches in ``text``, of the gap before each and of the tested group; NULL without a match."""
    pattern = F.lit(rule.pattern)
    parts = {"gap": F.split(text, rule.pattern, -1), "length": F.regexp_extract_all(text, pattern, F.lit(0)),
             "tested": F.regexp_extract_all(text, pattern, F.lit(rule.group))}
    lengths = F.arrays_zip(*[F.transform(found, F.length).alias(name) for name, found in parts.items()])
    return F.when(text.rlike(rule.pattern), F.struct(F.lit(number).alias("rule"), lengths.alias("matches")))


def scan(texts: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
         text_col: str = "text") -> DataFrame:
    """Scan the texts whose blob the ledger does not hold under these rules; returns the new ledger rows.

    A ledger row is ``(blob, version, found)``. ``found`` lists ``(start, rule, kind, end, after)`` by
    start, in code points and with ``end`` exclusive; ``after`` is where the findings before it end.
    It is empty for a clean blob, which so counts as scanned too. Equal texts are scanned once.
    """
    blobs = texts.select(blob_of(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if ledger is not None:
        known = ledger.filter(F.col("version") == rules_version(rules)).select("blob").distinct()
        blobs = blobs.join(known, "blob", "left_anti")
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))

    hits = F.array_compact(F.array(*[_matches(F.col("text"), i, rule) for i, rule in enumerate(rules)]))
    matches = (blobs.select("blob", F.explode_outer(hits).alias("hit"))
               .select("blob", "hit.rule", F.posexplode_outer("hit.matches").alias("place", "match")))
    # The text after the last match is a gap too: its row has no length, hence no end and no kind.
    end = F.sum("length").over(Window.partitionBy("blob", "rule").orderBy("place"))
    kind, least = (F.element_at(F.array(*[F.lit(getattr(r, name)) for r in rules]), F.col("rule") + 1)
                   for name in ("kind", "least"))
    spans = (matches.select("blob", "rule", "place", "match", (F.col("match.gap") + F.col("match.length")).alias("length"))
             .withColumn("end", end).withColumn("start", F.col("end") - F.col("match.length"))
             .withColumn("kind", F.when(F.col("match.tested") >= least, kind)))
    earlier = Window.partitionBy("blob").orderBy("start", "rule").rowsBetween(Window.unboundedPreceding, -1)
    after = F.coalesce(F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(earlier), F.lit(0))
    listed = spans.withColumn("after", after).groupBy("blob").agg(F.array_sort(F.collect_list(
        F.when(F.col("kind").isNotNull(), F.struct("start", "rule", "kind", "end", "after")))).alias("found"))
    return listed.select("blob", F.lit(rules_version(rules)).alias("version"), "found")


def update_ledger(texts: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Scan what the ledger stored at ``path`` does not hold yet, add it there and return the whole ledger."""
    spark = texts.sparkSession
    try:
        known = spark.read.parquet(path)
    except AnalysisException:  # the first run
        known = None
    scan(texts, known, rules, text_col).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def with_findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                  name: str = "found") -> DataFrame:
    """Add the ledger's findings to every row of ``docs``, in place of a column ``name``: all paths to a blob get them."""
    known = (ledger.filter((F.col("version") == rules_version(rules)) & (F.size("found") > 0))
             .select(F.col("blob").alias("_blob"), F.col("found").alias("_found")))
    joined = docs.drop(name).withColumn("_address", blob_of(F.col(text_col))).join(known, F.col("_address") == F.col("_blob"), "left")
    return joined.withColumn(name, F.coalesce("_found", F.array().cast(known.schema["_found"].dataType))).drop("_address", "_blob", "_found")


def redact(text: Column, found: Column) -> Column:
    """The text with every finding replaced by a mask; overlapping findings get one mask."""
    masked = F.transform(found, lambda s: F.when(s["start"] >= s["after"], F.concat(
        F.substr(text, s["after"] + 1, s["start"] - s["after"]), F.lit(MASK))).otherwise(""))
    rest = F.substr(text, F.array_max(F.transform(found, lambda s: s["end"])) + 1)
    return F.when(F.size(found) == 0, text).otherwise(F.concat(F.array_join(masked, ""), rest))


def redacted_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in their texts masked and their lengths brought up to date."""
    ledger = update_ledger(docs, scratch_path(docs.sparkSession, "secret-ledger"), text_col=text_col)
    marked = with_findings(docs, ledger, text_col=text_col, name="_secrets")
    changed = F.size("_secrets") > 0
    marked = marked.withColumn(text_col, redact(F.col(text_col), F.col("_secrets")))
    if length_col:
        marked = marked.withColumn(length_col, F.when(changed, F.length(text_col)).otherwise(F.col(length_col)))
    return marked.select(*docs.columns)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: number of findings by kind and their places in the text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ledger = update_ledger(docs.select("text"), scratch_path(spark, "secret-ledger"))
    found = F.col("found")
    spans = F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.array_remove(F.transform(found, lambda s: s["kind"] != F.lit(r.kind)), True)).cast("long")
              .alias(f"n_{r.kind}") for r in RULES]
    return (with_findings(docs.select("doc_id", "text"), ledger)
            .select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans")))
