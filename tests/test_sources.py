"""Tests for reading tables, models, extracts and warehouse queries."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringrank import Sources
from ringrank.jobs.scoring import score_leads, score_snapshot
from ringrank.plans.quality import source_load_audit
from ringrank.sources.models import Node, TreeModel, load_model
from ringrank.sources.tables import SourceError
from tests.support import create_arrow_table, write_tables
from tests.worked_example import WORKED_EXAMPLE


def test_reports_all_schema_errors(spark, tmp_path):
    location = write_tables(tmp_path, {}, without=["taggings"])
    pq.write_table(pa.table({"id": ["7"]}), tmp_path / "client_accounts.parquet")
    with pytest.raises(SourceError) as exc_info:
        source_load_audit(spark, location)
    assert "table taggings is missing" in str(exc_info.value)
    assert "client_accounts.id is string, expected bigint" in str(exc_info.value)
    assert "client_accounts.created_at is missing" in str(exc_info.value)


def test_rejects_unknown_source_role(spark, example):
    with pytest.raises(SourceError, match="call_logs"):
        Sources(spark, example).replace(call_logs=spark.range(1))


def test_model_table_round_trip(spark, messy):
    model = load_model(Sources(spark, messy)["models"], "candidate")
    assert load_model(model.to_table(spark), "candidate") == model


def test_rejects_missing_or_invalid_models(spark, example):
    with pytest.raises(SourceError, match="named 'absent'"):
        load_model(Sources(spark, example)["models"], "absent")
    with pytest.raises(SourceError, match="lack date_contact"):
        TreeModel("short", 0.0, ("contact_id", "lead_age"), ())
    with pytest.raises(SourceError, match="undeclared"):
        TreeModel(
            "stray",
            0.0,
            ("contact_id", "date_contact"),
            (Node(0, 0, "lead_age", 1, 1, 2),),
        )


def test_missing_column_fails_job_instead_of_reading_nulls(spark, tmp_path):
    location = write_tables(tmp_path, WORKED_EXAMPLE)
    Sources(spark, location).verify("dials")
    dials = create_arrow_table("dials", WORKED_EXAMPLE["dials"]).drop(["talk_duration"])
    pq.write_table(dials, tmp_path / "v_call_dial_logs.parquet")
    with pytest.raises(SourceError, match="talk_duration is missing"):
        score_leads(spark, location)


@pytest.fixture
def url(spark):
    """Return the JDBC URL of a new embedded Derby database. No network port is opened."""
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
