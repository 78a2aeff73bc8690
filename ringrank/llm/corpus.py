"""Corpus table readers and SQL helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import materialize

# Contents of a regex character class: space, and tab through carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a directory on any Spark-supported file system."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``body`` with ``name`` bound to ``value``.

    The value is evaluated once per row. If it were a separate column, the optimizer could inline it
    into a lambda function, where it would be re-evaluated for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a per-document table to avoid sorting the other side's texts.

    The table grows with the corpus, so it is never broadcast and the plan is the same at any scale.
    """
    return df.hint("shuffle_hash")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping the row whose text sorts last.

    All rows with a null id are kept. The check for duplicates reads only the id column, and the
    input is returned unchanged if there are none.
    """
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    duplicate_ids = materialize(duplicate_ids)
    if duplicate_ids.isEmpty():
        return docs
    rows = skew_join(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids, "doc_id", "left"
    )
    deduplicated = (
        rows.filter("count > 1")
        .groupBy("doc_id")
        .agg(expr("max_by(row, struct(row.text, sha2(to_json(row), 256))) AS row"))
    )
    return (
        rows.filter("count IS NULL").select("row.*").union(deduplicated.select("row.*"))
    )
