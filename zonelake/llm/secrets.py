"""Secret scans with a ledger of the texts already scanned.

Every text version is addressed by its SHA-256.  The ledger keeps, for each
(text, rules version) pair, what the rules found; a scan reads only texts whose
pair is not in the ledger yet, each once however many documents hold it, and
then joins the findings back to all documents.  Changing any rule changes the
version, so that all texts are scanned again.

Only DataFrame functions are used.  NULL texts count as empty and hold nothing;
repeated rows get the same findings; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.lake import checkpoint_root
from zonelake.llm.spans import SPAN, joined, match_spans, replaced
from zonelake.llm.text import free_name
from zonelake.sources.inputs import raw_table
from zonelake.sources.tables import append_table, create_table_if_absent, read_table

#: Kind, pattern, group whose length counts, least length.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?", 0, 0),
    ("service_token", r"\b(gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35})", 0, 0),
    ("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 0),
)
BASE_KINDS = ("assign", "access", "hex")
LEDGER = f"blob string, rules string, spans {SPAN}"


def rules_version(rules: tuple = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def found_secrets(text: Column, rules: tuple = RULES) -> Column:
    """All spans, ordered by start, then by the order of the rules."""
    spans = F.flatten(F.array(*(
        F.transform(match_spans(text, kind, pattern, group, least),
                    lambda s, order=order: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["kind"].alias("kind"), s["end"].alias("end")))
        for order, (kind, pattern, group, least) in enumerate(rules))))
    return F.transform(F.array_sort(spans), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_ledger(texts: DataFrame, ledger: str, rules: tuple = RULES) -> DataFrame:
    """Scan the texts (one column) that the ledger at path ``ledger`` lacks, and return its rows for these rules.

    A run that stops midway has added nothing or whole rows; the next one scans the rest.
    """
    spark, version = texts.sparkSession, rules_version(rules)
    create_table_if_absent(spark.createDataFrame([], LEDGER), ledger)
    text = F.col(f"`{texts.columns[0]}`")
    versions = texts.select(blob(text).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
    seen = read_table(spark, ledger).where(F.col("rules") == version)
    unseen = versions.join(seen, "blob", "left_anti").dropDuplicates(["blob"])
    append_table(spark, unseen.select("blob", F.lit(version).alias("rules"), found_secrets(F.col("text"), rules).alias("spans")), ledger)
    return read_table(spark, ledger).where(F.col("rules") == version)


def scan(docs: DataFrame, ledger: str, text: str = "text", into: str = "secrets", rules: tuple = RULES) -> DataFrame:
    """The documents with one more column: the array of (kind, start, end) found in each text."""
    found = update_ledger(docs.select(F.col(f"`{text}`")), ledger, rules).where(F.size("spans") > 0)
    key = free_name("blob", [*docs.columns, into])
    found = found.select(F.col("blob").alias(key), F.col("spans").alias(into))
    return (docs.withColumn(key, blob(F.col(f"`{text}`"))).join(found, key, "left")
            .withColumn(into, F.coalesce(F.col(into), F.array().cast(SPAN))).drop(key))


def mask_secrets(docs: DataFrame, ledger: str, text: str = "text", by: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in their text replaced; other columns are unchanged."""
    into = free_name("secrets", docs.columns)
    masked = scan(docs, ledger, text, into)
    clean = F.when(F.size(into) > 0, replaced(F.col(f"`{text}`"), F.col(into), by)).otherwise(F.col(f"`{text}`"))
    return masked.withColumn(text, clean).drop(into)


def new_ledger(spark: SparkSession) -> str:
    """The path of a ledger that doesn't exist yet, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/zonelake/ledger-{uuid.uuid4().hex[:12]}"


def secret_scan_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    docs = raw_table(spark, root, "documents").select("doc_id", "text")
    found = scan(docs, new_ledger(spark)).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
