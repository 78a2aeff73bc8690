"""Queries that run each operator with its production settings on the full tables in a folder.

The folder must contain ``documents.parquet``, and for two of the queries ``labels.parquet`` or
``pages.parquet``. Large outputs such as token ids are returned as digests, so that runs are easy to
compare; call the operators directly for the full output.
"""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ringrank.llm.corpus import read_table
from ringrank.llm.exact_dedup import find_duplicates
from ringrank.llm.jaccard import jaccard_join
from ringrank.llm.licenses import scan_licenses
from ringrank.llm.packing import pack_documents
from ringrank.llm.passages import report_duplicate_passages
from ringrank.llm.quality import evaluate_quality
from ringrank.llm.sharding import assign_shards
from ringrank.llm.tokens import Tokenizer
from ringrank.llm.toxicity import train_toxicity
from ringrank.llm.url_filter import filter_urls, create_rule_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEPARATOR_ID = 1
SHARDS = 8
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Selects the third of the documents held out from toxicity model training.
_HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 3 <=> 1"


def sql_definition(name: str) -> str:
    """Read ``sql/<name>.sql``, the reference SQL that defines exactly what a query returns."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_default_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the byte-level tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer(spark, Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.75."""
    return jaccard_join(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model and score every document. ``held_out`` marks the evaluation set."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(f"NOT ({_HOLDOUT_PREDICATE})")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the threshold and outlier checks."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate part of an earlier document."""
    return report_duplicate_passages(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed by the ``URL_RULES`` matching its URL or aliases."""
    return filter_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires
    recomputing the assignment.
    """
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    encoded = load_default_tokenizer(spark, tokenizer_dir).round_trip(docs)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return find_duplicates(read_table(spark, folder, "documents"))


def mixture_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into pieces of 2,048-token sequences that each match the corpus source mix."""
    docs = read_table(spark, folder, "documents")
    return describe_pieces(
        pack_documents(docs, load_default_tokenizer(spark, tokenizer_dir), SEPARATOR_ID)
    ).drop("ids")


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each packed piece."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
