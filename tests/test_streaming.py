"""Each streaming job, fed shuffled batches and stopped once, ends where a batch run does."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringrank import Sources
from ringrank.catalog import STREAM_JOBS
from ringrank.definitions import sql_definition
from ringrank.storage.files import Folder
from ringrank.streaming.alerts import RedialBursts, UnreturnedInbounds
from ringrank.streaming.calls import (
    CallFacts,
    HourlyCallVolume,
    LateDialLegs,
    SaleAttribution,
)
from ringrank.streaming.leads import ContactState, LeadIntake, LeadScores
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    create_arrow_table,
    assert_same_table,
    collect_by_key,
    bind_test_dates,
    run_concurrently,
    run_sql,
    write_tables,
)
from tests.worked_example import (
    EXPECTED_SCORES,
    TWO_STUMP_MODEL,
    WORKED_EXAMPLE,
    make_call,
    make_contact,
    make_dial,
    contacts_with_statuses,
)

ANSWERED = (2, 6)


def deliver_and_process(job, inbox, rows):
    """Add one file to the inbox, and let the job catch up."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(job.role, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    return job.catch_up(job.read_arrivals(inbox, files_per_batch=1))


@pytest.fixture(scope="module")
def replay(spark, messy, messy_rows, tmp_path_factory):
    """Each job's result after two batches. The second stops after its first commit, and resumes."""
    root = tmp_path_factory.mktemp("streams")
    publish = Folder.publish
    doomed = set()

    def commit_and_stop_if_doomed(folder, name, text):
        publish(folder, name, text)
        if folder.path.endswith("_journal") and doomed & set(folder.path.split("/")):
            if json.loads(text)["load"].startswith("batch-"):
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    def run(job_type):
        name = job_type.__name__
        rows = messy_rows[job_type.role]
        inbox = root / f"inbox of {name}"

        def new_job():
            return bind_test_dates(job_type)(Sources(spark, messy), root / name)

        deliver_and_process(new_job(), inbox, rows[::2])
        doomed.add(name)
        with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
            deliver_and_process(new_job(), inbox, rows[1::2])
        doomed.remove(name)
        resumed = new_job()
        return resumed.catch_up(resumed.read_arrivals(inbox, files_per_batch=1))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", commit_and_stop_if_doomed)
        outcomes = run_concurrently(run, STREAM_JOBS.values())
    return lambda job_type: outcomes[job_type].result()


@pytest.fixture
def defined(messy):
    return lambda name: run_sql(sql_definition(name), messy)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_call_facts(replay, defined):
    assert_same_table(replay(CallFacts), defined("call_facts"))


def test_late_dial_legs(replay, defined, messy_rows):
    legs = group_rows(
        {tuple(leg.values()) for leg in messy_rows["dials"]}, lambda leg: leg[0]
    )
    assert collect_by_key(
        replay(LateDialLegs), "call_id", "distinct_legs", "talk_duration", "cc90"
    ) == {
        fact["call_id"]: (
            len(legs[fact["call_id"]]),
            fact["talk_duration"],
            fact["cc90"],
        )
        for fact in defined("call_facts").to_pylist()
        if fact["call_id"] in legs
    }


def test_hourly_call_volume(replay, defined):
    timed = [row for row in defined("countable_calls").to_pylist() if row["created_at"]]
    hours = group_rows(
        timed,
        lambda row: (
            row["created_at"].replace(minute=0, microsecond=0),
            row["provider"],
        ),
    )
    expected = [
        (
            *hour,
            len(calls),
            sum(row["call_type"] == 1 for row in calls),
            sum(row["call_result"] in ANSWERED for row in calls),
        )
        for hour, calls in hours.items()
    ]
    found = map(tuple, replay(HourlyCallVolume).collect())
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_sale_attribution(replay, defined):
    qualifying = [
        row
        for row in defined("call_history").to_pylist()
        if row["cc90"] and row["date_call"] and row["client_created_at"]
        if row["date_call"] <= row["client_created_at"]
    ]
    credited = replay(SaleAttribution)
    found = collect_by_key(
        credited, "client_id", "call_id", "contact_id", "qualifying_cc90s"
    )
    assert found == {
        account: (
            *max((row["call_id"], row["contact_id"]) for row in calls),
            len(calls),
        )
        for account, calls in group_rows(
            qualifying, lambda row: row["client_id"]
        ).items()
    }


def test_contact_state(replay, defined):
    columns = (
        "contact_id call_id date_call cc90 previous_attempts total_connects total_inbounds "
        "previous_cc90s cumulative_talktime_secs last_cc90_timestamp"
    ).split()
    history = defined("call_history").to_pylist()
    last_calls = [row for row in history if row["attempt_ord"] == row["total_attempts"]]
    expected = [tuple(row[name] for name in columns) for row in last_calls]
    assert sorted(map(tuple, replay(ContactState).collect())) == sorted(expected)


def test_lead_scores(replay, defined):
    scores = replay(LeadScores)
    assert_same_table(scores.drop("last_call_id"), defined("score_leads"))
    latest = {
        row["contact_id"]: row["call_id"]
        for row in defined("lead_snapshot").to_pylist()
    }
    assert (
        collect_by_key(scores, "contact_id", "last_call_id").items() <= latest.items()
    )


def test_lead_intake(replay, defined, messy_rows):
    found = replay(LeadIntake).collect()
    assert sorted(lead.contact_id for lead in found) == sorted(
        row["id"]
        for row in messy_rows["contacts"]
        if row["valid_lead"] == 1 and row["contact_status_id"] in (1, 2)
    )
    for name in ("lead_channel_class", "campaign_subject_flags", "lead_form_fields"):
        batch = {row["contact_id"]: row for row in defined(name).to_pylist()}
        for lead in found:
            wanted = batch[lead.contact_id]
            assert all(
                lead[column] == wanted[column] for column in wanted if column in lead
            )


def test_redial_bursts(replay, defined):
    dialled = [
        row
        for row in defined("countable_calls").to_pylist()
        if row["call_type"] == 2
        and row["created_at"]
        and row["dialed_number"] is not None
    ]
    bursts = []
    for row in sorted(
        dialled, key=lambda row: (row["dialed_number"], row["created_at"])
    ):
        number = row["dialed_number"]
        moment = row["created_at"]
        if (
            not bursts
            or bursts[-1][0] != number
            or moment - bursts[-1][2] > timedelta(minutes=30)
        ):
            bursts.append((number, moment, moment, 0, 0))
        _, first, _, calls, connects = bursts[-1]
        bursts[-1] = (
            number,
            first,
            moment,
            calls + 1,
            connects + (row["call_result"] in ANSWERED),
        )
    expected = [burst for burst in bursts if burst[3] >= 3]
    assert len(expected) > 5
    assert sorted(map(tuple, replay(RedialBursts).collect())) == expected


def test_unreturned_inbounds(replay, defined):
    def phone(row):
        number = row["caller_id" if row["call_type"] == 1 else "dialed_number"]
        return re.sub("[^0-9]", "", number or "")

    calls = defined("countable_calls").to_pylist()
    calls = [row for row in calls if row["created_at"] and len(phone(row)) >= 7]
    outbound = group_rows((row for row in calls if row["call_type"] == 2), phone)
    missed = [
        row
        for row in calls
        if row["call_type"] == 1 and row["call_result"] not in ANSWERED
    ]
    expected = {
        row["id"]: (phone(row), row["created_at"])
        for row in missed
        if not any(
            timedelta(0) < back["created_at"] - row["created_at"] <= timedelta(hours=1)
            for back in outbound[phone(row)]
        )
    }
    assert 0 < len(expected) < len(missed)
    assert (
        collect_by_key(replay(UnreturnedInbounds), "call_id", "phone", "missed_at")
        == expected
    )


def test_a_lead_whose_inputs_turn_null_loses_its_score(spark, tmp_path):
    # Call 1 also rang contact 1, and so lends its creation time to contact 2. Call 2 does not.
    tables = {
        "dials": [make_dial(1, 1), make_dial(1, 2), make_dial(2, 2)],
        "contacts": [make_contact(1, datetime(2024, 1, 1)), make_contact(2, None)],
        "models": [TWO_STUMP_MODEL],
    }
    job = LeadScores(
        Sources(spark, write_tables(tmp_path / "in", tables)), tmp_path / "store"
    )
    scores = deliver_and_process(job, tmp_path / "inbox", [make_call(1, None)])
    assert collect_by_key(scores, "contact_id", "last_call_id") == {2: 1}
    assert (
        deliver_and_process(job, tmp_path / "inbox", [make_call(2, None)]).count() == 0
    )


def test_bounded_state_still_takes_late_calls_and_drops_recent_repeats(
    spark, example, tmp_path
):
    job = CallFacts(Sources(spark, example), tmp_path / "store", forget_after="1 day")
    deliver_and_process(job, tmp_path / "inbox", [make_call(1, datetime(2024, 1, 1))])
    late = [
        make_call(1, datetime(2024, 1, 1)),
        make_call(2, datetime(2001, 1, 1)),
        make_call(3, None),
    ]
    facts = deliver_and_process(job, tmp_path / "inbox", late)
    assert sorted(row.call_id for row in facts.collect()) == [1, 2, 3]


def test_scores_follow_a_reactivation_and_a_request_not_to_call(spark, tmp_path):
    def deliver_under(name, contacts, calls):
        folder = write_tables(tmp_path / name, {**WORKED_EXAMPLE, "contacts": contacts})
        job = bind_test_dates(LeadScores)(Sources(spark, folder), tmp_path / "store")
        return collect_by_key(
            deliver_and_process(job, tmp_path / "inbox", calls),
            "contact_id",
            "score_final",
        )

    assert deliver_under(
        "1", contacts_with_statuses(3, 2), WORKED_EXAMPLE["calls"]
    ).keys() == {2}
    assert deliver_under("2", contacts_with_statuses(2, 5), []) == {
        1: EXPECTED_SCORES[1]
    }


@pytest.mark.parametrize("job_type", STREAM_JOBS.values())
def test_all_stream_state_can_be_forgotten(spark, example, tmp_path, job_type):
    job = job_type(Sources(spark, example), tmp_path / "store", forget_after="1 day")
    plan = (
        job.prepare(job.read_arrivals(tmp_path, 1))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert not re.search(r"Aggregate|Deduplicate \[", plan)
