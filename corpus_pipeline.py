"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input of later stages. Each stage consumes the previous stage's
output, and all but the last preserve the document schema. ``run`` materializes each result as
Parquet in the shared folder, so losing an executor never recomputes a completed stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ringrank.llm.corpus import read_table
from ringrank.llm.exact_dedup import drop_exact_duplicates
from ringrank.llm.jaccard import drop_near_duplicates
from ringrank.llm.packing import pack_documents
from ringrank.llm.passages import drop_duplicate_passages
from ringrank.llm.quality import drop_low_quality
from ringrank.llm.queries import SEPARATOR_ID, describe_pieces, load_default_tokenizer
from ringrank.storage.scratch import ScratchFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers by language and source."""
    return drop_low_quality(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the smallest id.

    Rows that share an id collapse to one row. Rows with a null id are retained.
    """
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus rows with a null id or no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars`` if present."""
    deduplicated_df = drop_duplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, even empty ones, into training sequences and return the segments with ids."""
    return describe_pieces(
        pack_documents(docs, load_default_tokenizer(spark), SEPARATOR_ID)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_first_copies),
    ("ngram_jaccard_join", keep_first_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixture_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchFolder(spark)
    for _, stage in STAGES:
        docs = scratch.supersede(stage(spark, docs, sf_dir))
    return docs
