"""Column expressions for a lead's status, acquisition channel and web form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, substring_index, when

from ringrank.config import Rules
from ringrank.functions.columns import flag

# The labels that precede each answer in the web form text, and the delimiter that ends an answer.
FORM_LABELS = {
    "how_soon": "How Soon: ",
    "grade_level": "Grade Level: ",
    "who_needs_tutor": "Who Needs Tutor: ",
}
FORM_SEPARATOR = " |"


def is_active(rules: Rules) -> Column:
    """Match valid leads with an active status."""
    return expr("valid_lead = 1") & col("contact_status_id").isin(
        *rules.active_statuses
    )


def phone_lead_flag(rules: Rules) -> Column:
    """Return 1 for phone leads, otherwise 0. A lead with a null source counts as a web lead."""
    return flag(col("lead_source").isin(*rules.phone_sources))


def subject_flags(rules: Rules) -> dict[str, Column]:
    """Flag whether the advertised subject is test preparation and whether it is an empty string."""
    return {
        "is_test_prep": flag(col("subject").isin(*rules.test_prep_subjects)),
        "is_subject_na": flag("subject = ''"),
    }


def channel_key(rules: Rules) -> Column:
    """Build the lookup key used to classify a lead's channel; null if any component is null.

    Paid search keys include the ad type and, for tutoring ads, the subject.
    """
    suffix = when(
        col("subject_type").isin(*rules.tutor_subject_types),
        expr("concat(':', subject_type, ':', subject)"),
    ).otherwise(expr("concat(':', subject_type)"))
    source = col("lead_source")
    return concat(source, when(source == rules.search_source, suffix).otherwise(""))


def form_answers() -> dict[str, Column]:
    """Parse answers from ``message``: empty string for a missing label, null for a null message."""
    return {name: _extract_form_answer(label) for name, label in FORM_LABELS.items()}


def _extract_form_answer(label: str) -> Column:
    # Append the label as a sentinel so that a message without it yields an empty answer.
    before_second_label = substring_index(concat("message", lit(label)), label, 2)
    return substring_index(
        substring_index(before_second_label, label, -1), FORM_SEPARATOR, 1
    )
