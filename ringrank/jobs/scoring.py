"""Jobs that compute and publish scores from raw tables, a delivered extract or a warehouse query.

Each run writes JSON records partitioned by its UTC date and time::

    <output>/scores/run_date=2024-02-01/run_time=180000/revision=1/part-*.json
    <output>/set_aside/run_date=2024-02-01/run_time=180000/revision=1/part-*.json

It also records its fingerprint (see ``build_run_fingerprint``). An identical rerun writes nothing,
but a run for the same time with a different job, model, rules or input creates a new revision.

If ``output`` is omitted, the job writes to a scratch folder and only the returned rows are kept.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringrank.concurrency import run_concurrently
from ringrank.config import DEFAULT_RULES, PRODUCTION_MODEL, Rules
from ringrank.functions.clock import (
    resolve_local_time,
    resolve_utc_time,
    timestamp_ntz_lit,
)
from ringrank.functions.columns import named
from ringrank.operators.audit import deduplicate_with_counts, audit_contact_ids
from ringrank.operators.encoding import null_inputs
from ringrank.operators.features import STATE_COLUMNS, features_at
from ringrank.operators.leads import get_lead_attribute_roles
from ringrank.operators.scoring import predict
from ringrank.operators.snapshot import get_active_lead_calls, build_lead_states
from ringrank.sources.models import TreeModel, load_model
from ringrank.sources.tables import Location, Sources
from ringrank.storage.files import Folder
from ringrank.storage.json_array import read_json_array, write_json_array
from ringrank.storage.partitions import Partition, PartitionedOutput
from ringrank.storage.scratch import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

SCORE_SCHEMA = "contact_id bigint, score_final double"

# Consumers expect the best lead last, sorted by probability before it is reduced to five decimals.
SCORE_ORDER = ["probability", "contact_id"]


class RunConflictError(RuntimeError):
    """Raised when a different run wrote the output file, which consumers may already have read."""


def run_name(as_of: datetime) -> Partition:
    """Return a run's partition values: its UTC date and time."""
    utc_time = resolve_utc_time(as_of)
    return f"{utc_time:%Y-%m-%d}", f"{utc_time:%H%M%S}"


def build_run_fingerprint(
    job_name: str, model: TreeModel, rules: Rules, input_fingerprint: str
) -> str:
    """Serialize everything that determines a run's scores, except its ``as_of`` time, to JSON."""
    model_repr = repr((model.intercept, model.inputs, sorted(model.nodes)))
    model_hash = hashlib.sha256(model_repr.encode()).hexdigest()
    metadata = {
        "job": job_name,
        "model": model.name,
        "model_sha256": model_hash,
        "input": input_fingerprint,
    }
    return json.dumps({**metadata, "rules": vars(rules)}, default=str, indent=1)


class ScoreHistory:
    """Reads and writes the scoring runs in one output folder."""

    def __init__(self, spark: SparkSession, path: str):
        partition_cols = ("run_date", "run_time")
        self.scores = PartitionedOutput(
            spark, f"{path}/scores", SCORE_SCHEMA, partition_cols, "json"
        )
        self.set_aside = PartitionedOutput(
            spark,
            f"{path}/set_aside",
            "contact_id bigint, null_inputs string",
            partition_cols,
            "json",
        )

    def has(self, as_of: datetime, fingerprint: str) -> bool:
        """Return whether a completed run with this fingerprint exists for ``as_of``."""
        stored_fingerprint = self.scores.note_of(run_name(as_of))
        if stored_fingerprint == fingerprint:
            logger.info(
                "the run of %s at %s is already complete and is kept", *run_name(as_of)
            )
        elif stored_fingerprint is not None:
            logger.warning(
                "a different run of %s at %s is superseded", *run_name(as_of)
            )
        return stored_fingerprint == fingerprint

    def publish(
        self, as_of: datetime, fingerprint: str, predictions: DataFrame
    ) -> None:
        """Write the output of ``score_and_audit_leads``, with the scores last to commit the run."""
        self.set_aside.write_partition(
            run_name(as_of), predictions.filter("score_final IS NULL")
        )
        scored = predictions.filter("score_final IS NOT NULL").orderBy(*SCORE_ORDER)
        self.scores.write_partition(run_name(as_of), scored, fingerprint)

    def read(self, run_times: Iterable[datetime] | None = None) -> DataFrame:
        """Read ``as_of`` (UTC), ``contact_id`` and ``score_final`` for the given runs, or all."""
        runs = self.scores.read(None if run_times is None else map(run_name, run_times))
        as_of_expr = "to_timestamp_ntz(concat(run_date, ' ', run_time), 'yyyy-MM-dd HHmmss') AS as_of"
        return runs.selectExpr(as_of_expr, "contact_id", "score_final")


def score_and_audit_leads(
    snapshot: DataFrame, model: TreeModel, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score a lead snapshot from any source and log its data quality issues.

    Rows are deduplicated, and ``copies`` holds each row's occurrence count. A lead with a null
    model input is kept, with a null score and the names of those inputs in ``null_inputs``.
    """
    features = features_at(
        deduplicate_with_counts(snapshot),
        timestamp_ntz_lit(resolve_local_time(as_of, rules.zone)),
    )
    predictions = materialize(
        predict(features, model).select(
            "contact_id",
            "date_call",
            "date_contact",
            "copies",
            "probability",
            "score_final",
            null_inputs(model.inputs).alias("null_inputs"),
        )
    )
    unscored_count = audit_contact_ids(predictions, set_aside="score_final IS NULL")[
        "set_aside"
    ]
    level = logging.WARNING if unscored_count else logging.INFO
    logger.log(
        level,
        "%d leads set aside because an input of %r is null",
        unscored_count,
        model.name,
    )
    return predictions


def score_leads(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    output: str | None = None,
    as_of: datetime | None = None,
    redo: bool = False,
) -> DataFrame:
    """Compute and write each active lead's probability that a call at ``as_of`` becomes a CC90.

    ``as_of`` is the reference time for features (default: now); it does not filter the call
    history. A completed identical run is skipped unless ``redo`` is set. Returns the stored scores.
    """
    sources = Sources.at(spark, location)
    as_of = resolve_utc_time(as_of)
    model, fingerprint = prepare_run("live", sources, model_name)
    history = ScoreHistory(spark, resolve_output_folder(spark, output))
    if redo or not history.has(as_of, fingerprint):
        calls = materialize(get_active_lead_calls(sources))
        history.publish(
            as_of, fingerprint, score_and_audit_from_calls(calls, sources, model, as_of)
        )
    return history.read([as_of]).drop("as_of")


def score_run_export(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    output: str | None = None,
    as_of: datetime | None = None,
    redo: bool = False,
) -> DataFrame:
    """Export a run as a single JSON array to ``<output>/run_date=<date>/scores_<HHMMSS>.json``.

    The export is idempotent. With ``redo``, any existing file is first archived in ``_runs``
    next to its fingerprint. Returns the array elements with their positions.

    Raises:
        RunConflictError: If a different run wrote the file and ``redo`` is not set.
    """
    sources = Sources.at(spark, location)
    as_of = resolve_utc_time(as_of)
    model, fingerprint = prepare_run("live", sources, model_name)
    run_date, run_time = run_name(as_of)
    date_folder = Folder(
        spark, f"{resolve_output_folder(spark, output)}/run_date={run_date}"
    )
    file_name = f"scores_{run_time}.json"
    attempts = date_folder.find(f"_runs/{run_time}-*.identity")
    if date_folder.exists(file_name) and not redo:
        if not attempts or date_folder.read(attempts[-1]) != fingerprint:
            raise RunConflictError(
                f"{date_folder / file_name} is from a different run; pass redo to replace it"
            )
    else:
        predictions = score_and_audit_from_calls(
            materialize(get_active_lead_calls(sources)), sources, model, as_of
        )
        if date_folder.exists(file_name):
            date_folder.move(
                file_name, date_folder / f"_runs/{run_time}-{len(attempts):06d}.json"
            )
        date_folder.publish(
            f"_runs/{run_time}-{len(attempts) + 1:06d}.identity", fingerprint
        )
        scored = predictions.filter("score_final IS NOT NULL")
        write_json_array(
            scored, SCORE_ORDER, ["contact_id", "score_final"], date_folder / file_name
        )
    metadata_cols = named(run_date=f"DATE '{run_date}'", file_name=lit(file_name))
    return read_json_array(spark, date_folder / file_name, SCORE_SCHEMA).select(
        *metadata_cols, "*"
    )


def score_backfill(
    spark: SparkSession,
    location: Location,
    model_name: str = PRODUCTION_MODEL,
    output: str | None = None,
    *,
    run_times: Sequence[datetime],
    redo: bool = False,
) -> DataFrame:
    """Backfill scores for past run times, using only the calls made up to each time.

    Call facts are resolved once for all runs. Each run commits independently, and completed runs
    are skipped unless ``redo`` is set. Returns the stored scores for the requested runs.
    """
    sources = Sources.at(spark, location)
    model, fingerprint = prepare_run("backfill", sources, model_name)
    history = ScoreHistory(spark, resolve_output_folder(spark, output))
    unique_run_times = {run_name(as_of): as_of for as_of in run_times}.values()
    pending = [
        as_of
        for as_of in unique_run_times
        if redo or not history.has(as_of, fingerprint)
    ]
    if pending:
        calls = materialize(get_active_lead_calls(sources, "started_at"))

        def backfill_run(as_of: datetime) -> None:
            calls_as_of = calls.filter(
                col("started_at") <= timestamp_ntz_lit(resolve_utc_time(as_of))
            )
            history.publish(
                as_of,
                fingerprint,
                score_and_audit_from_calls(calls_as_of, sources, model, as_of),
            )

        run_concurrently(spark, backfill_run, pending)
    return history.read(run_times)


def score_snapshot(
    snapshot: DataFrame,
    model: TreeModel,
    output: str | None = None,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    redo: bool = False,
) -> DataFrame:
    """Score a precomputed lead snapshot and publish the run.

    Returns each scored lead with its parsed timestamps and its occurrence count in the input.
    """
    spark = snapshot.sparkSession
    as_of = resolve_utc_time(as_of)
    predictions = score_and_audit_leads(snapshot, model, as_of, rules)
    # A query result has no source files to fingerprint, so use a checksum of the rows instead.
    checksum = predictions.selectExpr(
        "string(sum(CAST(xxhash64(*) AS decimal(28, 0))))"
    ).first()[0]
    fingerprint = build_run_fingerprint("snapshot", model, rules, checksum or "")
    history = ScoreHistory(spark, resolve_output_folder(spark, output))
    if redo or not history.has(as_of, fingerprint):
        history.publish(as_of, fingerprint, predictions)
    return predictions.filter("score_final IS NOT NULL").drop(
        "probability", "null_inputs"
    )


def score_and_audit_from_calls(
    calls: DataFrame, sources: Sources, model: TreeModel, as_of: datetime
) -> DataFrame:
    """Run ``score_and_audit_leads`` on leads from materialized ``get_active_lead_calls`` output."""
    states = build_lead_states(calls, sources).selectExpr("date_call", *STATE_COLUMNS)
    return score_and_audit_leads(states, model, as_of, sources.rules)


def prepare_run(
    job_name: str, sources: Sources, model_name: str
) -> tuple[TreeModel, str]:
    """Return the model and the fingerprint for a run over the raw tables."""
    model = load_model(sources["models"], model_name)
    roles = (
        "calls",
        "originators",
        "dials",
        "contacts",
        "campaigns",
        *get_lead_attribute_roles(sources),
    )
    return model, build_run_fingerprint(
        job_name, model, sources.rules, sources.fingerprint(*roles)
    )
