"""Model features for a call placed at a given point in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hour, weekday

from ringrank.functions.clock import whole_days_between
from ringrank.functions.columns import Expression, to_column, named

CHANNEL_GROUP = "lead_source_roll_up"
FEATURES = (
    "latitude",
    "longitude",
    "is_test_prep",
    CHANNEL_GROUP,
    "is_phone_lead",
    "dow_contact_created",
    "hr_contact_created",
    "mon_contact_created",
    "week_contact_created",
    "hr_call_made",
    "dow_call_made",
    "previous_attempts",
    "prior_cc90s",
    "avg_talktime",
    "percent_inbounds",
    "percent_connect",
    "lead_age",
    "days_since_last_cc90",
    "last_call_cc90",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != CHANNEL_GROUP)
LABELS = ("cc90", "closed_that_call", "closed_ever")

# The lead snapshot columns used to compute the features.
STATE_COLUMNS = (
    "contact_id",
    "date_contact",
    "dow_contact_created",
    "hr_contact_created",
    "latitude",
    "longitude",
    CHANNEL_GROUP,
    "is_phone_lead",
    "is_test_prep",
    "previous_attempts",
    "total_connects",
    "total_inbounds",
    "total_talktime_mins",
    "last_cc90_timestamp",
    "prior_cc90s",
    "cc90",
)

# Fill values for missing snapshot data, as SQL literals. Models are trained on these values.
FILL_VALUES = {
    "latitude": "-200D",
    "longitude": "-200D",
    "hrs_response_weblead": "-1D",
    "tags_name": "'No Data'",
    "lead_source_roll_up": "'No Data'",
    "total_connects": "0",
    "total_inbounds": "0",
    "total_talktime_mins": "0D",
    "last_call_cc90": "0",
    "frequency_cc90s": "-1D",
    "prior_cc90s": "0",
    "avg_talktime": "-1D",
    "last_cc90_timestamp": "TIMESTAMP_NTZ '1900-01-01 12:00:00'",
}


def compute_features_at(df: DataFrame) -> DataFrame:
    """Replace null and NaN with ``FILL_VALUES``, skipping columns that are absent from ``df``."""
    filled_cols = {}
    for name, dtype in df.dtypes:
        if name in FILL_VALUES:
            value_expr = (
                f"nanvl({name}, {FILL_VALUES[name]})" if dtype == "double" else name
            )
            filled_cols[name] = expr(f"coalesce({value_expr}, {FILL_VALUES[name]})")
    return df.withColumns(filled_cols)


def features_at(snapshot: DataFrame, as_of: Expression) -> DataFrame:
    """Compute the ``FEATURES`` of the next call from lead snapshot rows.

    Five columns are redefined. ``lead_age``, ``hr_call_made`` and ``dow_call_made`` are computed
    at ``as_of``, ``last_call_cc90`` becomes the outcome of the row's own call, and
    ``percent_inbounds`` becomes a true fraction. ``dow_call_made`` counts from Monday while
    ``dow_contact_created`` counts from Sunday; saved models depend on this difference.

    Args:
        as_of: Local wall-clock time; a literal for a scoring run, or a column to vary it by row.
    """
    as_of = to_column(as_of)
    with_date_features = compute_features_at(snapshot).select(
        "*",
        *named(
            age_days=whole_days_between("date_contact", as_of),
            days_since_last_cc90=whole_days_between("last_cc90_timestamp", as_of),
            mon_contact_created="month(date_contact)",
            week_contact_created="weekofyear(date_contact)",
        ),
    )
    derived_cols = {
        "hr_call_made": hour(as_of),
        "dow_call_made": weekday(as_of),
        "lead_age": expr("age_days * 24"),
        "avg_talktime": expr(
            f"if(age_days > 0, total_talktime_mins / age_days, {FILL_VALUES['avg_talktime']})"
        ),
        "percent_connect": _share_of_attempts("total_connects"),
        "percent_inbounds": _share_of_attempts("total_inbounds"),
        "last_call_cc90": expr("cc90"),
    }
    return with_date_features.withColumns(derived_cols).drop("age_days")


def _share_of_attempts(count_col: str) -> Column:
    return expr(f"if(previous_attempts > 0, {count_col} / previous_attempts, 0D)")
