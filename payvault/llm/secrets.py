"""Incremental secret scan over every version of a set of files.

Content is addressed by its SHA-256: however many paths and versions share a
text, it is one blob and is scanned once.  A ledger table remembers which rule
versions have seen which blobs, so a run scans only unseen pairs: all rules on
new content, and new or changed rules on old content.  Findings are joined back
to every path that holds the blob.

Everything is expressed in column functions.  Spark has no function that returns
the positions of all matches, so positions are summed up from the pieces: a text
split at the matches gives the gaps, and gaps and matches in turn add up to the
offsets.  Offsets count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvault.session import run_dir
from payvault.sources.tables import read_table
from payvault.sources.writers import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern whose match counts if ``group`` has at least ``least`` characters.

    Raise ``version`` with every change: known content is then scanned again.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# In the order in which findings at one position are listed.
BASE_RULES = (
    Rule("assign", ASSIGNED, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
)

# A match is kept as the gap before it, its length and that of its counted group.
LEDGER_SCHEMA = (
    "blob binary, rules array<string>, "
    "matches array<struct<rule:string,parts:array<struct<gap:int,length:int,value:int>>>>"
)


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text is empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _matches(text: Column, rule: Rule) -> Column:
    """Gaps and lengths of a rule's matches; null if it has none or is not pending."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("length"),
        F.transform(values, F.length).alias("value"),
    )
    # The text after the last match is a gap without a match.
    parts = F.slice(parts, F.lit(1), F.size(found))
    return F.when(
        F.array_contains("pending", rule.key) & text.rlike(rule.pattern),
        F.struct(F.lit(rule.key).alias("rule"), parts.alias("parts")),
    )


def _scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """New ledger rows: one for each blob with a rule version that has not seen it."""
    contents = versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    # Copies collapse within each task first, so a text that fills the corpus is sent once per task.
    contents = contents.groupBy("blob").agg(F.first("text").alias("text"))
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    return (
        contents.join(seen, "blob", "left")
        .withColumn(
            "pending",
            F.array_except(F.array(*[F.lit(r.key) for r in rules]), F.coalesce("seen", F.array().cast("array<string>"))),
        )
        .where(F.size("pending") > 0)
        .select(
            "blob",
            F.col("pending").alias("rules"),
            F.array_compact(F.array(*[_matches(F.col("text"), r) for r in rules])).alias("matches"),
        )
    )


def ledger_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, findings)`` of the blobs in which these rule versions found something.

    ``findings`` holds structs ``(start, rank, kind, stop)`` in that order; ``rank``
    is the rule's place in ``rules``.
    """
    terms = ledger.sparkSession.createDataFrame(
        [(r.key, i, r.name, r.least) for i, r in enumerate(rules)], "rule string, rank int, kind string, least int"
    )
    parts = (
        ledger.select("blob", F.explode("matches").alias("m"))
        .select("blob", "m.rule", F.posexplode("m.parts").alias("i", "part"))
        .distinct()
    )
    up_to = Window.partitionBy("blob", "rule").orderBy("i")
    placed = parts.withColumn("stop", F.sum(F.col("part.gap") + F.col("part.length")).over(up_to).cast("int"))
    return (
        placed.join(F.broadcast(terms), "rule")
        .where(F.col("part.value") >= F.col("least"))
        .select("blob", F.struct((F.col("stop") - F.col("part.length")).alias("start"), "rank", "kind", "stop").alias("finding"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list("finding")).alias("findings"))
    )


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger has not seen, append that to it, and return findings by path.

    ``versions`` has a ``text`` and any columns that say where it stands, one row
    per path and version.  Returns these columns without the text, then ``blob``
    and ``findings`` (see :func:`ledger_findings`), null where a text has none;
    input columns of those two names are left out.  A null text counts as empty,
    repeated rows stay, and an empty table gives an empty result.
    """
    spark = versions.sparkSession
    known = path_exists(spark, ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if known else spark.createDataFrame([], LEDGER_SCHEMA)
    _scan_unseen(versions, ledger, rules).write.mode("append").parquet(ledger_path)
    found = ledger_findings(spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), rules)
    places = [c for c in versions.columns if c not in ("text", "blob", "findings")]
    return versions.select(*places, blob_id(F.col("text")).alias("blob")).join(found, "blob", "left").select(
        *places, "blob", "findings"
    )


def _spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the base rules, a digest of their spans, and all spans."""
    ledger_path = run_dir(spark, "secret_ledger")
    found = scan_versions(read_table(spark, data_dir, "documents").select("doc_id", "text"), ledger_path)
    findings = F.coalesce("findings", F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int>>"))
    base = F.filter(findings, lambda f: f["rank"] < len(BASE_RULES))
    kinds = F.transform(findings, lambda f: f["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, r.name))).cast("long").alias(f"n_{r.name}") for r in BASE_RULES
    ]
    return found.select("doc_id", *counts, F.sha2(_spans(base), 256).alias("base_sha256"), _spans(findings).alias("spans"))
