"""Queries that apply each operator to a full table, given a Spark session and a data directory.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. For
operators that produce text or files, the query returns checksums, which are easier to compare.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import size_in_bytes
from rowtide.llm import warc
from rowtide.llm.columns import null_to_empty
from rowtide.llm.decontamination import detect_contamination
from rowtide.llm.line_dedup import dedup_lines
from rowtide.llm.packing import PackingConfig, split_into_pieces, place_pieces
from rowtide.llm.pii import pseudonymize
from rowtide.llm.quality import evaluate_quality
from rowtide.llm.secret_scan import ENTROPY, PATTERNS, scan_secrets
from rowtide.llm.simhash import find_near_duplicate_groups
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.url_filter import UrlRule, UrlAction, classify_urls
from rowtide.scratch import materialize, new_folder

logger = logging.getLogger(__name__)

ROW_GROUP_BYTES = 128 * 2**20

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2

# Spark redacts the values of config keys that contain "secret".
PII_KEY_CONF = "spark.rowtide.pii.secret"
DEMO_PII_KEY = "for trial runs only"

SITE_RULES = (
    UrlRule.site(UrlAction.ALLOW, "com", "/"),
    UrlRule.site(UrlAction.BLOCK, "example.com", "/en/"),
    UrlRule.site(UrlAction.ALLOW, "www.example.com", "/en/"),
    UrlRule.site(UrlAction.BLOCK, "net", "/es/"),
    UrlRule.site(UrlAction.BLOCK, "net", "/fr/"),
)
# Block URLs with no useful training text: hosts matching a keyword, account pages and downloads.
_BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
_ACCOUNT_PAGES = ("cart", "checkout", "login", "signup", "wp-admin")
_DOWNLOAD_EXTENSIONS = ("apk", "dmg", "exe", "iso", "zip")
_BLOCKED_GLOBS = (
    *(
        f"{prefix}{keyword}[.-]*/**"
        for keyword in _BLOCKED_HOST_KEYWORDS
        for prefix in ("", "*[.-]")
    ),
    *(f"**/{page}{suffix}" for page in _ACCOUNT_PAGES for suffix in ("", "[/?]**")),
    *(
        f"*/**.{ext}{suffix}"
        for ext in _DOWNLOAD_EXTENSIONS
        for suffix in ("", "[?]**")
    ),
)
GLOB_RULES = tuple(UrlRule.glob(UrlAction.BLOCK, glob) for glob in _BLOCKED_GLOBS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file so one task doesn't process every row."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and size_in_bytes(spark, path) < ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and the remaining text's SHA-256."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, then by blocklist ``glob``, defaulting to allow."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), GLOB_RULES, overrides=SITE_RULES
    )
    site_rule = F.col("override").alias("rule")
    glob = F.col("rule").alias("glob")
    return classified.select(
        "page_id", "host", "path", site_rule, "verdict", glob, "canonical_url"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and outlier checks."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_signals").alias("failed_signals"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in the packed 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    config = PackingConfig()
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(docs, tokenizer_path, PACKING_END_ID, config.capacity)
    return place_pieces(pieces.drop("ids"), config)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return each page's record metadata."""
    archive_dir = out_dir or new_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir).select(
        "record_id",
        "page_id",
        "record_type",
        "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"),
    )
    response_cols = ["page_id", "payload_bytes", "payload_digest"]
    return warc.resolve_revisits(materialize(records), response_cols).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(F.isnotnull("refers_to"), F.col("response.page_id")).alias("refers_to"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as bit-packed token ids, read them back, and return their checksums."""
    docs = read_table(spark, data_dir, "documents")
    tokens_dir = out_dir or new_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    write_token_files(docs, tokens_dir, tokenizer_path, STORAGE_END_ID)
    return (
        read_token_files(spark, tokens_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def pseudonymized_texts(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's pseudonymized text and the kind and span of each PII mention.

    ``key`` defaults to the Spark config value ``spark.rowtide.pii.secret``.
    """
    key = key or spark.conf.get(PII_KEY_CONF, DEMO_PII_KEY)
    if key == DEMO_PII_KEY:
        logger.warning(
            "%s isn't set, so the surrogates follow from a public key", PII_KEY_CONF
        )
    return pseudonymize(read_table(spark, data_dir, "documents"), key).select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        _format_spans(F.col("entities")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and highest-overlap item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.array_max(
        F.transform("items", lambda item: F.struct(item.share, item.alias("item")))
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("items").cast("long").alias("n_items"),
        best_match["item"]["item_id"].alias("item_id"),
        F.zeroifnull(best_match["item"]["share"]).alias("item_share"),
        F.array_contains("items.reparameterised", True).alias("reparameterised"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, those spans' SHA-256, and all spans."""

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_findings = F.filter("findings", lambda finding: finding["kind"] != ENTROPY)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(pattern.kind) for pattern in PATTERNS),
        F.sha2(_format_spans(pattern_findings), 256).alias("base_sha256"),
        _format_spans(F.col("findings")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.concat_ws(",", formatted)
