"""Business rules and defaults shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

PRODUCTION_MODEL = "production"
CANDIDATE_MODEL = "candidate"

# Values of call_type.
INBOUND = 1
OUTBOUND = 2

# Advertised subjects that count as test preparation, spelled as in the campaign lookup.
TEST_PREP_SUBJECTS = (
    "ACT",
    "CFA Exam",
    "Colleges",
    "Competition",
    "Competition Law",
    "Competition Math",
    "Cpa",
    "CPA Exam",
    "Ged",
    "GMAT",
    "Gmat Verbal",
    "GRE",
    "Gre Analytical Writing",
    "Gre Verbal",
    "HSPT",
    "Hspt Language Skills",
    "Hspt Reading",
    "Isat",
    "ISEE",
    "Isee Lower Level",
    "Isee Lower Level Mathematics Achievement",
    "Isee Middle Level",
    "Isee Primary",
    "Isee Upper Level",
    "LSAT",
    "Lsat Analytical Reasoning",
    "Lsat Logical Reasoning",
    "MCAT",
    "Mcat Biological And Biochemical Foundations Of Living Systems",
    "Mcat Chemical And Physical Foundations Of Biological Systems",
    "Mcat Psychological Social And Biological Foundations Of Behavior",
    "Mcat Verbal Reasoning",
    "PSAT",
    "Psat Critical Reading",
    "Psat Mathematics",
    "Psat Writing Skills",
    "Quantitative Reasoning",
    "Quantitative Reasoning for Business",
    "SAT",
    "Sat Subject Test In Biology E M",
    "Sat Subject Test In Chemistry",
    "Sat Subject Test In German",
    "Sat Subject Test In Japanese With Listening",
    "Sat Subject Test In Latin",
    "Sat Subject Test In Literature",
    "Sat Subject Test In Mathematics Level 1",
    "Sat Subject Test In Mathematics Level 2",
    "Sat Subject Test In Physics",
    "Sat Subject Test In Spanish",
    "Sat Subject Test In United States History",
    "Sat Subject Test In World History",
    "SHSAT",
    "SSAT",
    "Ssat Elementary Level",
    "Ssat Middle Level",
    "Ssat Upper Level",
)


@dataclass(frozen=True)
class Rules:
    """Business rules that define countable calls, conversations and active leads.

    Attributes:
        zone: Time zone of the sales floor. Timestamps are stored in UTC; features use local time.
        line_types: Phone line types that identify sales calls.
        discarded_result: The ``call_result`` of calls that are always excluded.
        answered_results: The ``call_result`` values of answered calls.
        connected_result: The ``dial_result`` of a connected dial leg.
        cc90_seconds: Minimum talk time for a connected leg to count as a conversation.
        dialer_users: User ids under which the auto-dialler places calls.
        active_statuses: Statuses in which a valid lead is still eligible for calls.
        phone_sources: Channels whose leads came in by phone rather than by web form.
        search_source: The paid search channel, which is classified by ad type.
        tutor_subject_types: Paid search ad types that are further classified by subject.
        test_prep_subjects: Subjects that set ``is_test_prep``.
        profiles_since: Earliest enquiry date for which lead profiles are used.
        same_clock_attribution: Convert purchase times to local time before comparing them with
            call times. Off by default: the existing labels compare local call times with UTC
            purchase times, which credits calls made up to six hours after the purchase.
        tag_fanout: Count each call once per tag of its contact in the running totals, for models
            that were trained on histories inflated in this way.
    """

    zone: str = "America/Chicago"
    line_types: tuple[str, ...] = ("lead", "contact")
    discarded_result: int = 1
    answered_results: tuple[int, ...] = (2, 6)
    connected_result: int = 2
    cc90_seconds: int = 90
    dialer_users: tuple[int, ...] = (1000, 1001)
    active_statuses: tuple[int, ...] = (1, 2)
    phone_sources: tuple[str, ...] = ("Phone", "Phone - Paid", "Phone - Organic")
    search_source: str = "Paid Search - Google"
    tutor_subject_types: tuple[str, ...] = ("Tutor", "Tutors", "Tutoring")
    test_prep_subjects: tuple[str, ...] = TEST_PREP_SUBJECTS
    profiles_since: date = date(2017, 5, 1)
    same_clock_attribution: bool = False
    tag_fanout: bool = False


DEFAULT_RULES = Rules()
