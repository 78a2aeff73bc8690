"""Synthetic test dataset of seven calls and four contacts, small enough to verify by hand."""

from datetime import date, datetime


def make_call(call_id, created_at, call_type=2, call_result=2, **overrides):
    return {
        "id": call_id,
        "created_at": created_at,
        "call_type": call_type,
        "call_result": call_result,
        "line_type": "lead",
        **overrides,
    }


def make_originator(call_id, originator_id, originator_type="User"):
    return {
        "v_call_log_id": call_id,
        "originator_id": originator_id,
        "originator_type": originator_type,
    }


def make_dial(call_id, dialed_id, dial_result=2, talk_duration=120):
    return {
        "v_call_log_id": call_id,
        "dialed_id": dialed_id,
        "dial_result": dial_result,
        "talk_duration": talk_duration,
    }


def make_contact(contact_id, created_at, **overrides):
    return {
        "id": contact_id,
        "created_at": created_at,
        "valid_lead": 1,
        "contact_status_id": 1,
        **overrides,
    }


def make_stump(tree_id, feature, threshold, left_value, right_value):
    split = {"feature": feature, "threshold": threshold, "left_id": 1, "right_id": 2}
    return [
        {"tree_id": tree_id, "node_id": 0, **split},
        {"tree_id": tree_id, "node_id": 1, "leaf_value": left_value},
        {"tree_id": tree_id, "node_id": 2, "leaf_value": right_value},
    ]


TWO_STUMP_MODEL = {
    "model_name": "production",
    "intercept": -1.0,
    "dimensions": ["lead_age", "contact_id", "last_call_cc90", "date_contact"],
    "nodes": make_stump(0, "last_call_cc90", 0.5, -0.5, 0.8)
    + make_stump(1, "lead_age", 48.0, 0.4, -0.2),
}

# Scores by contact ID: sigmoid(-1 + 0.8 - 0.2) and sigmoid(-1 - 0.5 + 0.4).
EXPECTED_SCORES = {1: 0.40131, 2: 0.24974}

WORKED_EXAMPLE = {
    "calls": [
        make_call(101, datetime(2024, 1, 7, 17, 1), call_result=3),
        make_call(102, datetime(2024, 1, 8, 18)),
        make_call(103, datetime(2024, 1, 9, 18)),
        make_call(104, datetime(2024, 1, 10, 19), call_type=1, call_result=6),
        make_call(105, datetime(2024, 1, 11, 18), call_result=1),
        make_call(201, datetime(2024, 2, 1, 3, 30), call_type=1, call_result=4),
        make_call(301, datetime(2024, 1, 15, 18)),
    ],
    "originators": [
        make_originator(101, 1000),
        *(make_originator(call_id, 55) for call_id in (102, 103, 105, 301)),
        make_originator(104, 1, "Contact"),
        make_originator(201, 2, "Contact"),
    ],
    "dials": [
        make_dial(101, 1, 3, None),
        make_dial(102, 1, 2, 90),
        make_dial(103, 1, 2, 89),
        make_dial(103, 1, 3, 200),
        make_dial(104, 55, 2, 310),
        make_dial(105, 1, 2, 500),
        make_dial(301, 3, 2, 120),
    ],
    "contacts": [
        make_contact(1, datetime(2024, 1, 7, 16, 59), client_id=900),
        make_contact(2, datetime(2024, 2, 1, 3), contact_status_id=2),
        make_contact(3, datetime(2024, 1, 2, 12), valid_lead=0),
        make_contact(4, datetime(2024, 1, 2, 12)),
    ],
    "accounts": [{"id": 900, "created_at": datetime(2024, 1, 10, 15)}],
    "lead_sources": [
        {"lead_id": 1, "lead_source": "Paid Search - Google", "ad_group_id": 7},
        {"lead_id": 2, "lead_source": "Phone"},
    ],
    "campaigns": [{"ad_group_id": 7, "subject_type": "Tutor", "subject": "SAT"}],
    "profiles": [
        {
            "contact_id": 1,
            "latitude": 38.6,
            "longitude": -90.2,
            "lead_source_roll_up": "Paid",
            "created_internally": 0,
            "contact_created_date": date(2024, 1, 7),
        }
    ],
    "taggings": [
        {"taggable_id": 1, "taggable_type": "Contact", "tag_id": tag_id}
        for tag_id in (1, 2)
    ],
    "models": [TWO_STUMP_MODEL],
}


def contacts_with_statuses(first_status_id, second_status_id):
    """Return the example contacts with contact_status_id overridden for leads 1 and 2."""
    lead_1, lead_2, *others = WORKED_EXAMPLE["contacts"]
    return [
        {**lead_1, "contact_status_id": first_status_id},
        {**lead_2, "contact_status_id": second_status_id},
        *others,
    ]
