"""Tests against hand-computed results, independent of the Spark plans and SQL definitions."""

from datetime import datetime, timedelta, timezone

import pytest

from ringrank import Rules, Sources, share_call_facts
from ringrank.config import TEST_PREP_SUBJECTS
from ringrank.plans.calls import (
    call_facts,
    call_history,
    prior_cc90_counts,
    sale_attribution,
)
from ringrank.plans.features import (
    call_features,
    lead_snapshot,
    next_call_features,
    scoring_features,
)
from ringrank.plans.leads import campaign_subject_flags
from tests.support import AS_OF, collect_by_key, write_tables
from tests.worked_example import make_call, make_contact, make_dial, make_originator


def test_call_features_reflect_call_history(spark, example):
    features = collect_by_key(
        call_features(spark, example),
        "call_id",
        *(
            "attempt_ord",
            "cc90",
            "total_connects",
            "total_talktime_mins",
            "last_call_cc90",
        ),
        *(
            "prior_cc90s",
            "last_cc90_timestamp",
            "lead_age",
            "frequency_cc90s",
            "closed_that_call",
        ),
    )
    first_cc90 = datetime(2024, 1, 8, 12)
    second_cc90 = datetime(2024, 1, 10, 13)
    assert features == {
        101: (1, 0, 0, None, None, None, None, 1, None, 0),
        102: (2, 1, 1, 1.5, 0, None, first_cc90, 26, None, 0),
        103: (3, 0, 2, 290 / 60, 1, 1, first_cc90, 50, pytest.approx(0.48), 0),
        104: (4, 1, 3, 10, 0, 1, second_cc90, 75, pytest.approx(0.32), 1),
        201: (1, 0, 0, None, None, None, None, 0, 0, 0),
    }


def test_scoring_features_describe_call_at_as_of_time(spark, example, caplog):
    caplog.set_level("INFO", "ringrank")
    first, second = sorted(scoring_features(spark, example, AS_OF).collect())
    assert first[2:11] == (38.6, -90.2, 1, "Paid", 0, 0, 10, 1, 1)
    assert first[11:] == (12, 3, 4, 1, 0.4, 0.25, 0.75, 600, 21, 1, 1, 1, 1)
    assert second[2:11] == (-200, -200, 0, "None", 1, 3, 21, 1, 5)
    assert second[11:] == (12, 3, 1, 0, -1, 1, 0, 0, 45321, 0, 0, 0, 0)
    assert "2 lead rows, 2 after dropping repeats; 0 null and 0 repeated" in caplog.text


def test_time_features_use_as_of_even_before_lead_creation(spark, example):
    two_minutes_early = datetime(2024, 2, 1, 3, 58, tzinfo=timezone(timedelta(hours=1)))
    features_df = scoring_features(spark, example, as_of=two_minutes_early)
    time_columns = (
        "lead_age",
        "avg_talktime",
        "hr_call_made",
        "dow_call_made",
        "days_since_last_cc90",
    )
    assert collect_by_key(features_df, "contact_id", *time_columns)[2] == (
        -24,
        -1,
        20,
        2,
        45320,
    )


def test_next_call_features_use_only_prior_calls(spark, example):
    columns = (
        "previous_attempts",
        "last_call_cc90",
        "prior_cc90s",
        "days_since_last_cc90",
        "cc90",
    )
    assert collect_by_key(next_call_features(spark, example), "call_id", *columns) == {
        102: (1, 0, 0, 45297, 1),
        103: (2, 1, 0, 1, 0),
    }


@pytest.mark.parametrize(("same_clock", "credited"), [(False, 104), (True, 102)])
def test_sale_is_attributed_to_later_call_only_with_mixed_time_zones(
    spark, example, same_clock, credited
):
    sources = Sources(spark, example, Rules(same_clock_attribution=same_clock))
    sales_df = sale_attribution(spark, sources)
    assert collect_by_key(sales_df, "client_id", "call_id") == {900: credited}


@pytest.mark.parametrize("query", [call_history, call_features, lead_snapshot])
def test_tag_fanout_inflates_totals_but_not_ordinals(spark, example, query):
    calls_df = query(spark, Sources(spark, example, Rules(tag_fanout=True)))
    columns = "attempt_ord previous_attempts total_connects prior_cc90s last_call_cc90".split()
    actual = collect_by_key(calls_df, "call_id", *columns)
    assert (actual[104], actual[201]) == ((4, 8, 6, 1, 1), (1, 1, 0, None, None))


def test_new_rules_apply_even_after_facts_were_shared(spark, example):
    shared_sources = share_call_facts(Sources(spark, example))
    facts_df = call_facts(
        spark, shared_sources.with_rules(cc90_seconds=89, zone="Europe/Berlin")
    )
    assert collect_by_key(facts_df, "call_id", "cc90", "call_created_at")[103] == (
        1,
        datetime(2024, 1, 9, 19),
    )


def test_prior_cc90_counts_use_strictly_earlier_local_time(spark, tmp_path):
    # DST ends at 07:00 UTC, so call 2 is later than call 1 but has an earlier local time.
    timestamps = {
        1: datetime(2023, 11, 5, 6, 50),
        2: datetime(2023, 11, 5, 7, 10),
        3: datetime(2023, 11, 6),
        4: datetime(2023, 11, 6),
        5: None,
    }
    tables = {
        "calls": [
            make_call(call_id, timestamp) for call_id, timestamp in timestamps.items()
        ],
        "dials": [make_dial(call_id, 1) for call_id in timestamps],
        "contacts": [make_contact(1, AS_OF)],
    }
    counts_df = prior_cc90_counts(spark, write_tables(tmp_path, tables))
    assert collect_by_key(counts_df, "call_id", "prior_cc90s") == {
        1: 1,
        2: None,
        3: 2,
        4: 2,
        5: None,
    }


def test_contact_and_creation_time_are_independent_maxima(spark, tmp_path):
    tables = {
        "calls": [make_call(1, None, call_type=1)],
        "originators": [
            make_originator(1, 10),
            make_originator(1, 20),
            make_originator(1, 30),
        ],
        "contacts": [
            make_contact(10, datetime(2024, 1, 2, 6)),
            make_contact(20, datetime(2020, 1, 1)),
        ],
    }
    facts_df = call_facts(spark, write_tables(tmp_path, tables))
    assert collect_by_key(facts_df, "call_id", "contact_id", "contact_created_at") == {
        1: (20, datetime(2024, 1, 2))
    }


def test_snapshot_sorts_by_call_time_descending_nulls_first(spark, messy):
    timestamps = [row.date_call for row in lead_snapshot(spark, messy).collect()]
    non_null = [timestamp for timestamp in timestamps if timestamp is not None]
    assert len(non_null) < len(timestamps)
    assert timestamps == [None] * (len(timestamps) - len(non_null)) + sorted(
        non_null, reverse=True
    )


def test_flags_exactly_the_56_test_prep_subjects(spark, tmp_path):
    exams = "ACT,CFA Exam,Colleges,Competition,Cpa,CPA Exam,Ged,GMAT,GRE,HSPT,Isat,ISEE,LSAT,MCAT"
    exams += ",PSAT,Quantitative Reasoning,SAT,SHSAT,SSAT"
    sections = {
        "Competition": "Law,Math",
        "Gmat": "Verbal",
        "Gre": "Analytical Writing,Verbal",
        "Hspt": "Language Skills,Reading",
        "Isee": "Lower Level,Lower Level Mathematics Achievement,Middle Level,Primary,Upper Level",
        "Lsat": "Analytical Reasoning,Logical Reasoning",
        "Mcat": "Biological And Biochemical Foundations Of Living Systems,"
        "Chemical And Physical Foundations Of Biological Systems,"
        "Psychological Social And Biological Foundations Of Behavior,Verbal Reasoning",
        "Psat": "Critical Reading,Mathematics,Writing Skills",
        "Quantitative Reasoning": "for Business",
        "Sat Subject Test In": "Biology E M,Chemistry,German,Japanese With Listening,Latin,"
        "Literature,Mathematics Level 1,Mathematics Level 2,Physics,Spanish,"
        "United States History,World History",
        "Ssat": "Elementary Level,Middle Level,Upper Level",
    }
    subjects = exams.split(",")
    subjects += [
        f"{exam} {part}"
        for exam, parts in sections.items()
        for part in parts.split(",")
    ]
    assert len(set(subjects)) == len(set(TEST_PREP_SUBJECTS)) == 56

    subjects_by_id = dict(
        enumerate([*subjects, "sat", "GED", "SAT ", "Sat Subject Test In French"])
    )
    tables = {
        "contacts": [make_contact(row_id, AS_OF) for row_id in subjects_by_id],
        "lead_sources": [
            {"lead_id": row_id, "ad_group_id": row_id} for row_id in subjects_by_id
        ],
        "campaigns": [
            {"ad_group_id": row_id, "subject": name}
            for row_id, name in subjects_by_id.items()
        ],
    }
    flags_df = campaign_subject_flags(spark, write_tables(tmp_path, tables))
    assert collect_by_key(flags_df, "contact_id", "is_test_prep") == {
        n: int(n < 56) for n in subjects_by_id
    }
