"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition hashes its texts into sorted runs of digests, one run per digest range.
The partitions are then merged as a binomial tree: in every round, each sends its runs to the
partition whose index is its own with one more digit zeroed. The receiver merges the runs of each
range and keeps one entry per text, holding the smallest id and the row count.

This handles skew: a text that makes up a third of the corpus is still one entry per run, and a
merge never sees more than ``fan_in`` entries for it. The number of ranges grows with the corpus,
which keeps runs short and distributes even the root merge across the cluster. No text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from ringrank.functions.columns import named
from ringrank.llm.corpus import (
    WHITE_SPACE,
    with_shuffle_hash_hint,
    sql_let,
    deduplicate_by_doc_id,
)
from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import materialize

# Matches any whitespace sequence except a single space, which is already normalised.
_IRREGULAR_SPACE = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"


def find_duplicates(
    docs: DataFrame, fan_in: int = 8, run_entries: int = 2_048
) -> DataFrame:
    """Group rows whose texts are identical after collapsing whitespace to single spaces.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null and empty texts form
    one group. Identical rows are counted separately and get the same result. A row with a null id
    is kept only if every id in its group is null.

    Args:
        fan_in: Number of runs combined per merge; 2 gives the classic binomial tree.
        run_entries: Approximate number of entries per run at the root of the tree.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    digests = materialize(_compute_digests(docs))
    duplicate_groups = merge_digests(digests, fan_in, run_entries).filter(
        "group_size > 1"
    )
    return skew_join(digests, duplicate_groups, "sha256", "left").select(
        "doc_id",
        *named(
            keep_id="coalesce(keep_id, doc_id)",
            group_size="coalesce(group_size, 1)",
            kept="doc_id <=> coalesce(keep_id, doc_id)",
            text_sha256="lower(hex(sha256))",
        ),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, then drop the exact duplicates found by ``find_duplicates``."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = find_duplicates(docs.filter("doc_id IS NOT NULL")).filter("NOT kept")
    return docs.join(
        with_shuffle_hash_hint(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)


def merge_digests(digests: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    """Merge digests into one row per distinct text: ``sha256``, ``keep_id`` and ``group_size``.

    Args:
        digests: Materialized rows of ``doc_id``, ``node`` (the input partition), a 64-bit
            ``digest`` used as the sort key, and ``sha256`` to guard against digest collisions.
    """
    num_rows, num_nodes = digests.selectExpr(
        "count(*)", "coalesce(max(node), 0) + 1"
    ).first()
    num_ranges = max(1, math.ceil(num_rows / run_entries))
    runs = (
        digests.groupBy("node", "digest", "sha256")
        .agg(*named(keep_id="min(doc_id)", group_size="count(*)"))
        .groupBy("node", *named(digest_range=f"pmod(digest, {num_ranges})"))
        .agg(
            *named(
                run="sort_array(collect_list(struct(digest, sha256, keep_id, group_size)))"
            )
        )
    )
    stride = 1
    while stride < num_nodes:
        stride *= fan_in
        runs = (
            runs.groupBy("digest_range", *named(node=f"node - node % {stride}"))
            .agg(*named(merged="sort_array(flatten(collect_list(run)))"))
            .select("digest_range", "node", *named(run=_deduplicate_run_sql("merged")))
        )
    return runs.select(inline("run")).drop("digest")


def _compute_digests(docs: DataFrame) -> DataFrame:
    normalised_sql = f"regexp_replace(coalesce(text, ''), r'{_IRREGULAR_SPACE}', ' ')"
    return docs.selectExpr("doc_id", f"{normalised_sql} AS text").select(
        "doc_id",
        *named(
            node="bigint(spark_partition_id())",
            digest="xxhash64(text)",
            sha256="unhex(sha2(text, 256))",
        ),
    )


def _deduplicate_run_sql(run: str) -> str:
    """Build SQL that merges adjacent entries of a sorted run with the same digest and SHA-256."""
    group_starts_sql = f"""filter(
        sequence(0, size({run}) - 1),
        i -> i = 0 OR {run}[i].digest != {run}[i - 1].digest
            OR {run}[i].sha256 != {run}[i - 1].sha256)"""
    merged_sql = f"""transform(heads, (head, k) -> aggregate(
        sequence(head, coalesce(get(heads, k + 1), size({run})) - 1),
        {run}[head],
        (entry, i) -> if(i = head, entry, struct(
            entry.digest AS digest,
            entry.sha256 AS sha256,
            least(entry.keep_id, {run}[i].keep_id) AS keep_id,
            entry.group_size + {run}[i].group_size AS group_size))))"""
    return sql_let("heads", group_starts_sql, merged_sql)
