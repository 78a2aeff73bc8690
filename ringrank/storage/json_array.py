"""Read and write a sorted, single-file JSON array for consumers that cannot read part files.

Each element is on its own line, so executors can sort, serialize and later parse the elements in
parallel. Only the final step, concatenating the part files, is serial.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, from_json, struct, to_json, when

from ringrank.sources.literals import create_literal_df
from ringrank.storage.files import Folder
from ringrank.storage.scratch import ScratchFolder


def write_json_array(
    df: DataFrame, order_by: list[str], columns: list[str], path: str
) -> None:
    """Write ``columns`` of ``df`` to a new JSON array file, sorted ascending by ``order_by``.

    The file is staged and moved to ``path`` once complete; ``path`` must not already exist. ``df``
    should be materialized and unique on ``order_by``.
    """
    spark = df.sparkSession
    parent, name = path.rsplit("/", 1)
    sort_key = struct(*order_by)
    is_first_row = sort_key == df.select(F.min(sort_key)).scalar()
    line = concat(when(is_first_row, " ").otherwise(","), to_json(struct(*columns)))
    with ScratchFolder(spark, f"{parent}/_staging") as staging:
        parts_dir = Folder(spark, f"{staging.path}/parts")
        df.orderBy(*order_by).select(line).write.text(
            parts_dir.path, compression="none"
        )
        part_files = sorted(
            parts_dir.find("part-*"), key=lambda part: (int(part.split("-")[1]), part)
        )
        parts_dir.create("opening", "[\n")
        parts_dir.create("closing", "]\n")
        parts_dir.concatenate(["opening", *part_files, "closing"], name)
        parts_dir.move(name, path)


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by ``write_json_array``, adding a 1-based ``array_position`` column."""
    lines_df = (
        spark.read.text(path)
        .selectExpr(
            "value",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line",
        )
        .filter("value NOT IN ('[', ']')")
    )
    # Collects only one count per file split, i.e. one per task.
    split_counts = sorted(lines_df.groupBy("split").count().collect())
    starts = accumulate((count for _, count in split_counts), initial=0)
    offsets = [
        (split, start) for (split, _), start in zip(split_counts, starts, strict=False)
    ]
    element = from_json(expr("substring(value, 2)"), schema, {"mode": "FAILFAST"})
    position_expr = (
        "start + row_number() OVER (PARTITION BY split ORDER BY line) AS array_position"
    )
    return (
        lines_df.join(
            create_literal_df(spark, offsets, "split bigint, start bigint"), "split"
        )
        .select(expr(position_expr), element.alias("element"))
        .select("array_position", "element.*")
    )
