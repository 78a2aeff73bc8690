"""Generate small random input tables with a high proportion of edge cases.

All people, phone numbers, email addresses and form messages are synthetic.
"""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timedelta

from ringrank.operators.features import NUMERIC_FEATURES

CATCH_ALL_CONTACT_ID = 500

# An ID that cannot be represented exactly as a double.
HUGE_ID = 2**53 + 1

_CONTACT_IDS = [CATCH_ALL_CONTACT_ID, 1002, HUGE_ID, *range(3000, 3070)]
_STAFF_IDS = [1000, 1000, 1001, 1002, 1003, 1004, None]
_CHANNEL_GROUPS = [
    "Paid",
    "Paid",
    "paid",
    "Misc. Offline",
    "Événement",
    "it's",
    "",
    None,
]

# Base timestamps (UTC) covering both DST transitions, the year boundary and the default as-of time.
_TIMESTAMPS = [
    datetime(2023, 3, 12, 8),
    datetime(2023, 7, 1, 5),
    datetime(2023, 9, 20, 16),
    datetime(2023, 10, 9, 20),
    datetime(2023, 11, 5, 7),
    datetime(2023, 12, 27, 15),
    datetime(2024, 1, 1, 0),
    datetime(2024, 1, 18, 18),
    datetime(2024, 1, 31, 18),
    datetime(2024, 2, 1, 18),
]
_MESSAGES = [
    "How Soon: Now | Grade Level: 9 | Who Needs Tutor: Child | Notes: none",
    "Who Needs Tutor: Me| really\nGrade Level: 大学 | How Soon: ",
    "How Soon: first How Soon: second | Grade Level:  | Who Needs Tutor: x",
    "how soon: lower | How Soon:tight | How So",
    "filler " * 4000 + "| Grade Level: far down",
    "|",
    "",
    None,
]


class _DataGenerator(random.Random):
    def sometimes_null(self, value, share=0.06):
        return None if self.random() < share else value

    def moment(self):
        """Return a nullable timestamp. Ten-minute steps make ties and boundary values common."""
        offset = timedelta(
            minutes=10 * self.randint(-9, 9), microseconds=self.choice([0, 0, 0, 1])
        )
        return self.sometimes_null(self.choice(_TIMESTAMPS) + offset)

    def party(self):
        candidate_ids = [*_CONTACT_IDS, *[9999, None] * 5]
        return (
            CATCH_ALL_CONTACT_ID if self.random() < 0.33 else self.choice(candidate_ids)
        )

    def phone(self, party_id):
        suffix = f"{self.choice([party_id or 0] * 30 + [self.randint(3000, 3030)]) % 10000:04d}"
        variants = [f"+1555000{suffix}"] * 6 + [
            f"1 (555) 000-{suffix}",
            "anonymous",
            "123456",
            "",
            None,
        ]
        return self.choice(variants)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8 + 1)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed: int, num_calls: int = 900) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table role."""
    rng = _DataGenerator(seed)
    tables_allowing_duplicates = {
        **_generate_call_logs(rng, num_calls),
        **_generate_lead_details(rng),
        **_build_lookup_tables(),
    }
    return {
        **{
            role: rng.with_repeats(rows)
            for role, rows in tables_allowing_duplicates.items()
        },
        "contacts": [
            _generate_contact(rng, contact_id)
            for contact_id in (*_CONTACT_IDS, 4000, 4001)
        ],
        "accounts": [
            {"id": account_id, "created_at": rng.moment()}
            for account_id in range(900, 916)
        ],
        "models": [
            _model(rng, name) for name in ("production", "candidate", "retired")
        ],
    }


def _generate_call_logs(rng: _DataGenerator, num_calls: int) -> dict[str, list[dict]]:
    calls, originators, dials = [], [], []
    for call_id in rng.sample(range(-(2**60), 2**60), num_calls):
        call_type = rng.choice([1, 1, 1, 2, 2, 2, 2, 2, 2, 3, None])
        party_id = rng.party()
        is_inbound = call_type == 1
        phone_numbers = [rng.phone(party_id), "+15559990000"][
            :: 1 if is_inbound else -1
        ]
        calls.append(
            {
                "id": call_id,
                "created_at": rng.moment(),
                "call_type": call_type,
                "call_result": rng.choice([2, 2, 2, 2, 2, 6, 6, 3, 3, 4, 5, 1, None]),
                "caller_id": phone_numbers[0],
                "dialed_number": phone_numbers[1],
                "provider": rng.choice(["north", "north", "north", "North", "", None]),
                "line_type": rng.choice(
                    ["lead", "contact"] * 12 + ["Lead", "billing", None]
                ),
            }
        )
        for leg in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
            external_party_id = rng.party() if leg else party_id
            originators.append(
                {
                    "v_call_log_id": rng.choice([call_id] * 60 + [1]),
                    "originator_id": (
                        external_party_id if is_inbound else rng.choice(_STAFF_IDS)
                    ),
                    "originator_type": rng.choice(
                        ["User"] * 5 + ["Contact", "user", None]
                    ),
                }
            )
        for leg in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 4])):
            external_party_id = rng.party() if leg else party_id
            dials.append(
                {
                    "v_call_log_id": rng.choice([call_id] * 60 + [2]),
                    "dialed_id": (
                        rng.choice(_STAFF_IDS) if is_inbound else external_party_id
                    ),
                    "dial_result": rng.choice([2, 2, 2, 2, 3, None]),
                    "talk_duration": rng.choice(
                        [None, -5, 0, 30, 89, 90, 91, 600, 86_400]
                    ),
                }
            )
    return {"calls": calls, "originators": originators, "dials": dials}


def _generate_contact(rng: _DataGenerator, contact_id: int) -> dict:
    always_active = contact_id in (CATCH_ALL_CONTACT_ID, HUGE_ID, 4000)
    return {
        "id": contact_id,
        "created_at": datetime(2016, 10, 1, 9) if always_active else rng.moment(),
        "client_id": rng.sometimes_null(rng.randint(902, 918), share=0.6),
        "jurisdiction_id": rng.choice([1, 1, 1, 2, None]),
        "valid_lead": 1 if always_active else rng.choice([1] * 10 + [0, None]),
        "contact_status_id": (
            2 if always_active else rng.choice([1, 2] * 5 + [3, 3, 9, None])
        ),
        "contact_status": rng.choice(["New", "Working", None]),
        "message": rng.choice(_MESSAGES),
    }


def _generate_lead_details(rng: _DataGenerator) -> dict[str, list[dict]]:
    def sample_contact_ids():
        return [
            contact_id for contact_id in (*_CONTACT_IDS, 9999) if rng.random() < 0.9
        ]

    channels = ["Paid Search - Google"] * 5 + [
        "Phone",
        "Phone - Paid",
        "phone",
        "Referral",
        None,
    ]
    emails = [
        f"{name}@mail.example" for name in ("ann", " ANN", "bo", "Éva", "éva")
    ] + ["", " "]
    return {
        "lead_sources": [
            {
                "lead_id": contact_id,
                "lead_source": rng.choice(channels),
                "device": rng.choice(["mobile", "", None]),
                "ad_group_id": rng.sometimes_null(rng.randint(0, 20)),
            }
            for contact_id in sample_contact_ids()
        ],
        "profiles": [
            {
                "contact_id": contact_id,
                "latitude": rng.choice(
                    [rng.uniform(25, 48)] * 8 + [0.0, 95.0, math.nan, None]
                ),
                "longitude": rng.choice(
                    [rng.uniform(-120, -70)] * 8 + [0.0, math.inf, None]
                ),
                "tags_name": rng.choice(["online", "None", "", None]),
                "lead_source_roll_up": rng.choice(_CHANNEL_GROUPS),
                "created_internally": rng.choice([0] * 12 + [1, None]),
                "requested_specific_tutor": rng.choice([0, 1, None]),
                "email": rng.sometimes_null(rng.choice(emails), share=0.75),
                "contact_created_date": rng.choice(
                    [date(2023, 6, 1)] * 10
                    + [date(2017, 5, 1), date(2017, 4, 30), None]
                ),
            }
            for contact_id in sample_contact_ids()
        ],
        "visits": [
            {
                "contact_id": contact_id,
                "first_page": rng.choice(["/", "/offer?a=1?b", "?only", None]),
                "browser_name": rng.choice(["kite", "Kite", None]),
                "page_count": rng.sometimes_null(rng.randint(1, 9)),
            }
            for contact_id in sample_contact_ids()
        ],
        "taggings": [
            {
                "taggable_id": rng.choice(
                    [*_CONTACT_IDS, CATCH_ALL_CONTACT_ID, CATCH_ALL_CONTACT_ID, 9999]
                ),
                "taggable_type": rng.choice(
                    ["Contact"] * 6 + ["contact", "Client", None]
                ),
                "tag_id": rng.sometimes_null(rng.randint(1, 5)),
            }
            for _ in range(160)
        ],
    }


def _build_lookup_tables() -> dict[str, list[dict]]:
    subject_combinations = itertools.product(
        ["Tutor", "Class", "", None], ["SAT", "sat", "a:b", "", None]
    )
    channel_classes = {
        "Paid Search - Google:Tutor:SAT": "EW",
        "Paid Search - Google:Tutor:": "EW",
        "Paid Search - Google:Class": "EW",
        "Paid Search - Google:": "ew",
        "Referral": None,
        "Phone": "GW",
    }
    return {
        "campaigns": [
            {
                "ad_group_id": ad_group_id,
                "subject_type": subject_type,
                "subject": subject,
            }
            for ad_group_id, (subject_type, subject) in enumerate(subject_combinations)
        ],
        "channel_classes": [
            {"identifier": key, "ew_gw": value}
            for key, value in channel_classes.items()
        ],
    }


def _model(rng: _DataGenerator, name: str) -> dict:
    """Generate random trees over numeric and channel features, a label and an unknown feature."""
    levels = ["Paid", "paid", "Misc. Offline", "it's", "None", "Radio"]
    features = [
        *rng.sample(NUMERIC_FEATURES, 16),
        *(f"is_lead_source_roll_up_{level}" for level in rng.sample(levels, 5)),
        "cc90",
        "never_computed",
    ]
    nodes = []
    for tree_id in range(12):
        for node_id in range(7):
            split = {
                "feature": rng.choice(features),
                "threshold": rng.choice([-1.0, 0.0, 0.5, 1.0, 3.0, 12.0, 40.0, 2400.0]),
                "left_id": 2 * node_id + 1,
                "right_id": 2 * node_id + 2,
            }
            leaf = {"leaf_value": rng.uniform(-0.4, 0.4)}
            node_fields = split if node_id < 3 else leaf
            nodes.append({"tree_id": tree_id, "node_id": node_id, **node_fields})
    rng.shuffle(nodes)
    dimensions = rng.sample(
        [*features, "contact_id", "date_contact"], len(features) + 2
    )
    return {
        "model_name": name,
        "intercept": -1.0,
        "dimensions": dimensions,
        "nodes": nodes,
    }
