"""Schemas for the input tables and for the lead snapshot, an alternative input."""

from __future__ import annotations

from typing import NamedTuple


class TableSpec(NamedTuple):
    """An input table's physical name and DDL schema."""

    name: str
    schema: str

    @property
    def key(self) -> str:
        """The join key, which is the first column in the schema."""
        return column_names(self.schema)[0]


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema into a column-to-type mapping. Types must not contain spaces."""
    return dict(field.split() for field in schema.split(", "))


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema. Types must not contain spaces."""
    return list(parse_column_types(schema))


NODE_TYPE = (
    "struct<tree_id:int,node_id:int,feature:string,threshold:double,"
    "left_id:int,right_id:int,leaf_value:double>"
)

TABLES = {
    "calls": TableSpec(
        "v_call_logs",
        "id bigint, created_at timestamp_ntz, call_type int, call_result int, caller_id string, "
        "dialed_number string, provider string, line_type string",
    ),
    "originators": TableSpec(
        "v_call_originator_logs",
        "v_call_log_id bigint, originator_id bigint, originator_type string",
    ),
    "dials": TableSpec(
        "v_call_dial_logs",
        "v_call_log_id bigint, dialed_id bigint, dial_result int, talk_duration int",
    ),
    "contacts": TableSpec(
        "contacts",
        "id bigint, created_at timestamp_ntz, client_id bigint, jurisdiction_id bigint, "
        "valid_lead int, contact_status_id int, contact_status string, message string",
    ),
    "accounts": TableSpec("client_accounts", "id bigint, created_at timestamp_ntz"),
    "lead_sources": TableSpec(
        "lead_source",
        "lead_id bigint, lead_source string, device string, ad_group_id bigint",
    ),
    "campaigns": TableSpec(
        "subject_campaign_lookup",
        "ad_group_id bigint, subject_type string, subject string",
    ),
    "channel_classes": TableSpec("ew_gw_lookup", "identifier string, ew_gw string"),
    "profiles": TableSpec(
        "lead_throttling_leads",
        "contact_id bigint, latitude double, longitude double, tags_name string, "
        "adword_subject string, adword_subject_type string, lead_source_roll_up string, "
        "lead_source_rolled_up_device string, created_internally int, "
        "requested_specific_tutor int, email_platform string, email string, "
        "contact_created_date date",
    ),
    "visits": TableSpec(
        "lead_throttling_visitors_agg",
        "contact_id bigint, first_page string, platform_name string, browser_name string, "
        "page_count int, last_page string, last_paid_page string, price_pages_post_conv int",
    ),
    "taggings": TableSpec(
        "taggings", "taggable_id bigint, taggable_type string, tag_id bigint"
    ),
    "models": TableSpec(
        "score_models",
        f"model_name string, intercept double, dimensions array<string>, nodes array<{NODE_TYPE}>",
    ),
}

# Optional lookup. When provided, it supplies ``contact_status``, so contacts may omit that column.
STATUS_LOOKUP = TableSpec("contact_statuses", "id int, name string")
TABLES_BY_ROLE = {**TABLES, "statuses": STATUS_LOOKUP}

CALL_FEATURE_SCHEMA = (
    "call_id bigint, date_call timestamp_ntz, hr_call_made int, day_call_made int, "
    "dow_call_made int, week_call_made int, is_phone_lead int, hrs_response_weblead double, "
    "is_inbound int, contact_id bigint, date_contact timestamp_ntz, dow_contact_created int, "
    "hr_contact_created int, is_test_prep int, is_subject_na int, is_ew_lead int, "
    "latitude double, longitude double, tags_name string, lead_source_roll_up string, "
    "created_internally int, requested_specific_tutor int, is_email_id_given int, "
    "attempt_ord bigint, previous_attempts bigint, lead_age double, total_connects bigint, "
    "total_inbounds bigint, total_talktime_mins double, last_call_cc90 int, "
    "last_cc90_timestamp timestamp_ntz, prior_cc90s bigint, percent_inbounds bigint, "
    "frequency_cc90s double, talk_duration_mins double, cc90 int, closed_that_call int, "
    "closed_ever int"
)
SNAPSHOT_SCHEMA = f"{CALL_FEATURE_SCHEMA}, rn int"
