"""Balance shards by byte size using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are processed in descending size order, and each is assigned
to the least loaded shard. Any two shards therefore differ by at most the size of the largest group.

Groups of equal size are interchangeable, so the heap only needs a histogram of group sizes. That
histogram has at most ``sqrt(2 * total bytes)`` rows, regardless of the number of groups, and is
streamed through the heap to compute per-shard quotas. Groups are then assigned in parallel
according to those quotas.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ringrank.functions.columns import named
from ringrank.llm.offsets import with_offsets
from ringrank.operators.joins import skew_join
from ringrank.storage.scratch import ScratchFolder, materialize
from ringrank.workers import ship_package

_QUOTAS_PER_BATCH = 50_000


def assign_shards(
    docs: DataFrame, num_shards: int, together: str = "text"
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, in pseudorandom order.

    Also returns ``doc_id``, ``text_crc32`` and ``size``: the text's UTF-8 byte length plus one for
    a separator. Null text has size 1. Duplicate rows and rows with null ids also get slots. Ties go
    to the lowest shard id; some shards stay empty if there are fewer groups than shards.

    Args:
        together: A SQL expression for the grouping key. Rows with equal keys share a shard; null
            is treated as an empty string.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        crc_expr = "crc32(binary(coalesce(text, ''))) AS text_crc32"
        df = scratch.keep(
            docs.selectExpr("doc_id", crc_expr, *_size_and_group_exprs(together))
        )
        sharded = materialize(
            skew_join(df, _assign_groups(df, num_shards, scratch), "group_key")
        )
    ranked = with_offsets(sharded, "shard", ["doc_id", "size", "text_crc32"], "1")
    return ranked.selectExpr("doc_id", "size", "text_crc32", "shard", "offset AS slot")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, together: str = "text"
) -> None:
    """Write the documents to a new ``path`` as Parquet, partitioned into ``shard=N`` directories.

    Shard assignments match ``assign_shards`` and overwrite any existing ``shard`` column.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        groups = _assign_groups(
            docs.selectExpr(*_size_and_group_exprs(together)), num_shards, scratch
        )
        df = docs.selectExpr("struct(*) AS row", *_size_and_group_exprs(together))
        sharded = skew_join(df, groups, "group_key")
        sharded = sharded.select(
            col("row").withField("shard", col("shard")).alias("row")
        )
        sharded.select("row.*").hint("rebalance", "shard").write.partitionBy(
            "shard"
        ).parquet(path)


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Assign ``count`` equal-sized groups to the least loaded shards and return per-shard counts.

    The result matches assigning one group at a time, but the cost does not grow with ``count``
    because the least loaded shards are first filled to a common target load in a single step.

    Args:
        heap: A min-heap of ``(load, shard)`` for every shard, updated in place.
    """
    least_loaded, total_load = [], size * count
    while (
        heap
        and len(least_loaded) < count
        and heap[0][0] * len(least_loaded) <= total_load
    ):
        least_loaded.append(heapq.heappop(heap))
        total_load += least_loaded[-1][0]
    target_load = total_load // len(least_loaded)
    if heap:
        target_load = min(target_load, heap[0][0])

    quotas: Counter[int] = Counter()
    for load, shard in least_loaded:
        quotas[shard] = (target_load - load) // size
        heapq.heappush(heap, (load + quotas[shard] * size, shard))
    for _ in range(count - quotas.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        quotas[shard] += 1
    return +quotas


def _size_and_group_exprs(together: str) -> list[str]:
    return [
        "coalesce(octet_length(text), 0) + 1L AS size",
        f"unhex(sha2(coalesce(string({together}), ''), 256)) AS group_key",
    ]


def _assign_groups(df: DataFrame, num_shards: int, scratch: ScratchFolder) -> DataFrame:
    """Assign a ``shard`` to each ``group_key``."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    groups = scratch.keep(df.groupBy("group_key").agg(*named(bytes="sum(size)")))
    quotas = scratch.keep(
        _build_quota_table(groups.groupBy("bytes").count(), num_shards)
    )
    ranked = with_offsets(groups, "bytes", ["group_key"], "1")
    return skew_join(ranked, quotas, "bytes").selectExpr(
        "group_key",
        "int(takers[size(filter(quota_ends, last -> last <= offset))]) AS shard",
    )


def _build_quota_table(histogram: DataFrame, num_shards: int) -> DataFrame:
    """Return the target shards and their cumulative quotas for each group size."""

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        chunk_size = max(1, _QUOTAS_PER_BATCH // num_shards)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                rows = batch.slice(start, chunk_size).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_allocate_quotas(heap, *row.values()) for row in rows]
                )

    ship_package(histogram.sparkSession)
    sorted_histogram = histogram.repartition(1).sortWithinPartitions(desc("bytes"))
    return sorted_histogram.mapInArrow(
        compute_quotas, "bytes bigint, takers array<bigint>, quota_ends array<bigint>"
    )


def _allocate_quotas(heap: list[tuple[int, int]], size: int, count: int) -> dict:
    quotas = assign_to_least_loaded(heap, size, count)
    return {
        "bytes": size,
        "takers": list(quotas),
        "quota_ends": list(accumulate(quotas.values())),
    }
