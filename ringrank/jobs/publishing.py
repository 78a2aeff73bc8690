"""Publish lead scores as a table in the Spark session catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringrank.config import PRODUCTION_MODEL
from ringrank.functions.clock import resolve_utc_time
from ringrank.jobs.scoring import score_and_audit_from_calls, run_name
from ringrank.operators.leads import contact_records, join_leads
from ringrank.operators.snapshot import get_active_lead_calls
from ringrank.sources.models import load_model
from ringrank.sources.schemas import parse_column_types
from ringrank.sources.tables import Location, SourceError, Sources
from ringrank.storage.partitions import PartitionedOutput
from ringrank.storage.scratch import materialize

PUBLISHED_SCHEMA = "contact_id bigint, contact_status_id int, contact_status string, score_final double"


def publish_scores(
    spark: SparkSession,
    location: Location,
    name: str,
    output: str,
    model_name: str = PRODUCTION_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Score all active leads and publish them as the external table ``name``.

    Each run is written to a new folder under ``output`` before the table location is switched to
    it, so readers see either the old rows or the new ones. Returns the table from the catalog.

    Raises:
        SourceError: If the table already exists but is not external or has a different schema.
    """
    sources = Sources.at(spark, location)
    as_of = resolve_utc_time(as_of)
    table_exists = spark.catalog.tableExists(name)
    if table_exists and (
        spark.catalog.getTable(name).tableType != "EXTERNAL"
        or dict(spark.table(name).dtypes) != parse_column_types(PUBLISHED_SCHEMA)
    ):
        raise SourceError(f"table {name} exists and does not hold published scores")

    model = load_model(sources["models"], model_name)
    predictions = score_and_audit_from_calls(
        materialize(get_active_lead_calls(sources)), sources, model, as_of
    )
    scored = join_leads(
        predictions.filter("score_final IS NOT NULL"), contact_records(sources)
    )
    run_output = PartitionedOutput(
        spark, output, PUBLISHED_SCHEMA, ("run_date", "run_time")
    )
    partition_path = run_output.write_partition(run_name(as_of), scored)
    if table_exists:
        escaped_path = partition_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_path}'",
            {"name": name},
        )
    else:
        spark.catalog.createTable(name, partition_path, "parquet")
    return spark.table(name)
