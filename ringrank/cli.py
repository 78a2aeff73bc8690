"""Call analytics and lead scoring on Spark."""

from __future__ import annotations

import argparse
import hashlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from ringrank.catalog import BATCH_JOBS, STREAM_JOBS
from ringrank.config import PRODUCTION_MODEL, Rules
from ringrank.jobs.erasure import PersonalRecords
from ringrank.jobs.incremental import (
    CallFactStore,
    CurrentScores,
    LeadScoreStore,
    SnapshotStore,
)
from ringrank.jobs.publishing import publish_scores
from ringrank.jobs.scoring import (
    RunConflictError,
    prepare_run,
    run_name,
    score_snapshot,
)
from ringrank.operators.calls import share_call_facts
from ringrank.plans.queues import compute_current_scores
from ringrank.session import build_session
from ringrank.sources.extracts import read_extract
from ringrank.sources.literals import create_literal_df
from ringrank.sources.models import load_model
from ringrank.sources.tables import SourceError, Sources
from ringrank.sources.warehouse import Warehouse
from ringrank.training.registry import ModelRegistry

Handler = Callable[[Sources, argparse.Namespace], DataFrame]

# Job parameters exposed as command-line options for any job whose signature includes them.
_JOB_OPTIONS = {
    "model_name": {"help": "the stored model to use"},
    "output": {"required": True, "help": "the folder that the job writes to"},
    "name": {"required": True, "help": "the table to publish, such as marts.scores"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the job's clock, in UTC (default: now)",
    },
    "run_times": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "in UTC",
    },
    "holdout_from": {
        "type": datetime.fromisoformat,
        "help": "first local time to hold out",
    },
    "months": {"nargs": "+", "help": "rebuild only these, such as 2023-07"},
    "redo": {
        "action": "store_true",
        "help": "write a new revision of a run that is complete",
    },
    "forget_after": {"help": "how long repeats are recognised, such as '30 days'"},
}
_STORES = {
    "upsert_call_facts": CallFactStore,
    "refresh_lead_snapshot": SnapshotStore,
    "sync_lead_scores": LeadScoreStore,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in ``argv``, and save or show the resulting DataFrame."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringrank").setLevel(logging.INFO)
    try:
        result_df = args.handler(_load_sources(args), args)
    except (SourceError, RunConflictError) as error:
        raise SystemExit(f"ringrank: {error}") from error
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, handler: Handler
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("--input", help="the folder of the input tables")
        command.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="ROLE=NAME_OR_PATH",
            help="read one table from elsewhere, such as accounts=crm.clients; may be repeated",
        )
        command.add_argument(
            "--save", help="write the returned rows to this new Parquet folder"
        )
        command.add_argument(
            "--registry", help="also use the models that were trained into here"
        )
        command.add_argument(
            "--zone", default=Rules.zone, help="the sales floor's time zone"
        )
        command.add_argument(
            "--same-clock", action="store_true", help="make sale times local"
        )
        command.add_argument(
            "--tag-fanout", action="store_true", help="count calls once per tag"
        )
        for option in _get_option_names(job):
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, default=argparse.SUPPRESS, **_JOB_OPTIONS[option]
            )
        command.set_defaults(job=job, handler=handler, as_of=datetime.now(timezone.utc))
        return command

    for name, batch_job in BATCH_JOBS.items():
        add_command(name, batch_job, _run_batch)
    for name, job_type in STREAM_JOBS.items():
        stream_parser = add_command(f"stream_{name}", job_type, _run_stream)
        stream_parser.add_argument(
            "--inbox", required=True, help="the folder in which new files land"
        )
        stream_parser.add_argument(
            "--store", required=True, help="the job's tables and checkpoint"
        )
        stream_parser.set_defaults(as_of=None)
        stream_parser.add_argument("--files-per-batch", type=int, default=1000)
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    for name, store_type in _STORES.items():
        load_parser = add_command(name, store_type, _apply_load)
        load_parser.add_argument(
            "--store", required=True, help="the folder of the stored table"
        )
        load_parser.add_argument(
            "--load", required=True, help="a name that is unique to this load"
        )

    queries_parser = add_command("run_several", _run_batch_queries, _run_batch_queries)
    queries_parser.add_argument(
        "--queries", nargs="+", required=True, choices=BATCH_JOBS, metavar="QUERY"
    )
    queries_parser.add_argument(
        "--into", required=True, help="gets one new Parquet folder per query"
    )
    merge_parser = add_command("merge_scores", CurrentScores, _merge_scores)
    merge_parser.add_argument(
        "--store", required=True, help="the folder of the stored table"
    )
    snapshot_parser = add_command("score_snapshot", score_snapshot, _score_snapshot)
    source_group = snapshot_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--extract", help="a folder of JSON-lines files")
    source_group.add_argument(
        "--warehouse", type=Path, help="a JSON file: url, options, query or table"
    )
    add_command("publish_scores", publish_scores, _run_batch)
    erase_parser = add_command("erase_contacts", _erase_contacts, _erase_contacts)
    erase_parser.add_argument(
        "--store", required=True, help="the folder of the stored records"
    )
    erase_parser.add_argument(
        "--requests", required=True, help="a Parquet table of contact_id"
    )
    subparsers.choices["refresh_lead_snapshot"].add_argument(
        "--changed", help="a Parquet table with the contact_id of every changed contact"
    )
    sync_parser = subparsers.choices["sync_lead_scores"]
    for command in (queries_parser, merge_parser, sync_parser):
        command.add_argument(
            "--as-of", default=argparse.SUPPRESS, **_JOB_OPTIONS["as_of"]
        )
    for command in (merge_parser, snapshot_parser, sync_parser):
        command.add_argument(
            "--model-name", default=PRODUCTION_MODEL, **_JOB_OPTIONS["model_name"]
        )
    return parser


def _load_sources(args: argparse.Namespace) -> Sources:
    rules = Rules(
        args.zone, same_clock_attribution=args.same_clock, tag_fanout=args.tag_fanout
    )
    locations = dict(option.partition("=")[::2] for option in args.table)
    sources = Sources(build_session(), args.input, rules, locations)
    if args.registry is None:
        return sources
    registry_models_df = ModelRegistry(sources.spark, args.registry).tree_table()
    other_models_df = sources["models"].join(
        registry_models_df, "model_name", "left_anti"
    )
    return sources.replace(models=other_models_df.unionByName(registry_models_df))


def _get_option_names(job: Callable) -> list[str]:
    return [name for name in inspect.signature(job).parameters if name in _JOB_OPTIONS]


def _get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in _get_option_names(job) if name in args
    }


def _run_batch(sources: Sources, args: argparse.Namespace) -> DataFrame:
    return args.job(sources.spark, sources, **_get_job_kwargs(args.job, args))


def _run_batch_queries(sources: Sources, args: argparse.Namespace) -> DataFrame:
    """Run multiple queries on call facts computed once, writing each result to its own folder."""
    spark = sources.spark
    shared_sources = share_call_facts(sources)
    outputs = [(name, f"{args.into.rstrip('/')}/{name}") for name in args.queries]
    for name, folder in outputs:
        query = BATCH_JOBS[name]
        query(spark, shared_sources, **_get_job_kwargs(query, args)).write.parquet(
            folder
        )
    return create_literal_df(spark, outputs, "query string, folder string")


def _run_stream(sources: Sources, args: argparse.Namespace) -> DataFrame:
    job = args.job(sources, args.store, **_get_job_kwargs(args.job, args))
    input_stream = job.read_arrivals(args.inbox, args.files_per_batch)
    if args.every is None:
        return job.catch_up(input_stream)
    job.start(input_stream, processingTime=args.every).awaitTermination()
    return job.result()


def _apply_load(sources: Sources, args: argparse.Namespace) -> DataFrame:
    store = args.job(sources.spark, args.store)
    options = _get_job_kwargs(store.apply, args)
    if getattr(args, "changed", None):
        options["changed"] = sources.spark.read.parquet(args.changed)
    return store.apply(args.load, sources, **options)


def _merge_scores(sources: Sources, args: argparse.Namespace) -> DataFrame:
    _, run_identity = prepare_run("merge", sources, args.model_name)
    load_id = "-".join(
        [*run_name(args.as_of), hashlib.sha256(run_identity.encode()).hexdigest()]
    )
    scores_df = compute_current_scores(sources, args.model_name, args.as_of)
    return CurrentScores(sources.spark, args.store).merge(load_id, scores_df)


def _erase_contacts(sources: Sources, args: argparse.Namespace) -> DataFrame:
    """Erase contacts and their calls from the store, after loading any input tables into it."""
    records = PersonalRecords(sources.spark, args.store)
    if args.input or args.table:
        records.store(sources)
    return records.erase(sources.spark.read.parquet(args.requests))


def _score_snapshot(sources: Sources, args: argparse.Namespace) -> DataFrame:
    if args.extract:
        snapshot_df = read_extract(sources.spark, args.extract)
    else:
        settings = json.loads(args.warehouse.read_text(encoding="utf-8"))
        read_options = {key: settings.pop(key, None) for key in ("query", "table")}
        snapshot_df = Warehouse(**settings).read_snapshot(sources.spark, **read_options)
    model = load_model(sources["models"], args.model_name)
    return score_snapshot(
        snapshot_df, model, rules=sources.rules, **_get_job_kwargs(score_snapshot, args)
    )
