"""Build one fact row per call from the raw call, originator and dial logs."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ringrank.config import INBOUND, OUTBOUND, Rules
from ringrank.functions.calls import is_answered, is_countable, is_dialer, is_long_leg
from ringrank.functions.clock import to_local_time
from ringrank.functions.columns import flag, named
from ringrank.functions.leads import is_active
from ringrank.operators.joins import lookup_join, one_to_many_join, deduplicate_by_key
from ringrank.sources.schemas import column_names
from ringrank.sources.tables import Sources
from ringrank.storage.scratch import materialize

HEADER_SCHEMA = (
    "call_id bigint, call_created_at timestamp_ntz, call_type int, is_inbound int, "
    "is_answered int, call_result int, caller_id string, dialed_number string, provider string"
)
FACT_SCHEMA = (
    f"{HEADER_SCHEMA}, contact_id bigint, contact_created_at timestamp_ntz, talk_duration int, "
    "cc90 int"
)
FACT_COLUMNS = column_names(FACT_SCHEMA)
# String columns that most queries do not need, so they are read only on request.
CALL_DETAILS = ("caller_id", "dialed_number", "provider")
LEG_SUMMARY_SCHEMA = (
    "call_id bigint, talk_duration int, long_leg int, "
    "calling_id bigint, calling_active_id bigint, calling_created_at timestamp_ntz, "
    "called_id bigint, called_active_id bigint, called_created_at timestamp_ntz"
)


def call_headers(
    calls: DataFrame, rules: Rules, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one header row per countable call in the call log. ``started_at`` stays in UTC.

    Args:
        detail_cols: The ``CALL_DETAILS`` columns to include.
    """
    required_cols = ("id", "created_at", "call_type", "call_result", *detail_cols)
    derived_cols = named(
        call_id="id",
        call_created_at=to_local_time("created_at", rules.zone),
        call_type="call_type",
        is_inbound=f"int(call_type = {INBOUND})",
        is_answered=flag(is_answered(rules)),
        call_result="call_result",
        started_at="created_at",
    )
    countable_calls = calls.filter(is_countable(rules)).select(*required_cols)
    return deduplicate_by_key(countable_calls, "id").select(*derived_cols, *detail_cols)


def summarize_legs(sources: Sources, with_dialer: bool = False) -> DataFrame:
    """Aggregate originator and dial rows to one row per call, taking each column's maximum.

    The two logs are unioned rather than joined, to avoid a many-to-many row explosion for calls
    with many rows in both. Call direction determines which side identifies the contact, so both
    are kept: ``calling_*`` from the originators and ``called_*`` from the dial legs.
    """
    rules = sources.rules
    originators = sources["originators"].select(
        *named(
            call_id="v_call_log_id",
            party_id="originator_id",
            dialled="false",
            manual=1 - flag(is_dialer(rules)),
        )
    )
    dials = sources["dials"].select(
        *named(
            call_id="v_call_log_id",
            party_id="dialed_id",
            dialled="true",
            talk_duration="talk_duration",
            long_leg=flag(is_long_leg(rules)),
        )
    )
    contacts = sources["contacts"].select(
        *named(
            party_id="id",
            contact_id="id",
            created_at=to_local_time("created_at", rules.zone),
            active=is_active(rules),
        )
    )
    all_legs = originators.unionByName(dials, allowMissingColumns=True)
    legs = lookup_join(all_legs, contacts, "party_id", "left", spread_by="call_id")
    agg_exprs = {"talk_duration": "max(talk_duration)", "long_leg": "max(long_leg)"}
    for side, condition in (("calling", "NOT dialled"), ("called", "dialled")):
        agg_exprs[f"{side}_id"] = f"max(if({condition}, contact_id, NULL))"
        agg_exprs[f"{side}_active_id"] = (
            f"max(if({condition} AND active, contact_id, NULL))"
        )
        agg_exprs[f"{side}_created_at"] = f"max(if({condition}, created_at, NULL))"
    if with_dialer:
        agg_exprs["manual"] = "max(manual)"
    else:
        legs = legs.filter("dialled OR contact_id IS NOT NULL")
    return legs.groupBy("call_id").agg(*named(**agg_exprs))


def merge_leg_summaries(summaries: DataFrame) -> DataFrame:
    """Merge leg summaries from separate loads into one row per call."""
    agg_exprs = {
        name: f"max({name})" for name in summaries.columns if name != "call_id"
    }
    return summaries.groupBy("call_id").agg(*named(**agg_exprs))


def join_leg_summaries(headers: DataFrame, leg_summaries: DataFrame) -> DataFrame:
    """Enrich call headers with the contact, talk time and CC90 flag derived from their legs."""

    def external_party_expr(suffix: str) -> str:
        return f"if(is_inbound = 1, calling_{suffix}, called_{suffix})"

    derived_cols = {
        "contact_id": external_party_expr("id"),
        "contact_created_at": external_party_expr("created_at"),
        "talk_duration": "talk_duration",
        "cc90": "if(is_answered = 1 AND long_leg = 1, 1, 0)",
        "is_active": f"coalesce({external_party_expr('id')} = {external_party_expr('active_id')}, false)",
    }
    if "manual" in leg_summaries.columns:
        derived_cols["auto_1_manual_2"] = _dialer_code()
    joined = headers.alias("header").join(leg_summaries, "call_id", "left")
    return joined.select("header.*", *named(**derived_cols))


def resolve_calls(
    sources: Sources, detail_cols: Sequence[str] = (), with_dialer: bool = False
) -> DataFrame:
    """Return ``FACT_COLUMNS`` for every countable call, limiting details to ``detail_cols``.

    Two extra columns avoid downstream joins and cost nothing if unused: ``started_at`` (UTC)
    and ``is_active`` (whether the contact is an active lead). ``with_dialer`` adds
    ``auto_1_manual_2``, which also requires shuffling staff originator rows.
    """
    if sources.resolved_calls is not None:
        return sources.resolved_calls
    headers = call_headers(sources["calls"], sources.rules, detail_cols)
    return join_leg_summaries(headers, summarize_legs(sources, with_dialer))


def share_call_facts(sources: Sources) -> Sources:
    """Materialize the call facts once for reuse by all queries on the returned sources.

    Resolving calls dominates the cost of nearly every query. Changing the tables or rules
    afterwards invalidates the shared facts.
    """
    facts = materialize(resolve_calls(sources, CALL_DETAILS, with_dialer=True))
    return dataclasses.replace(sources, resolved_calls=facts)


def answered_calls(sources: Sources, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Return call facts for answered calls."""
    return _resolve_filtered_calls(sources, is_answered(sources.rules), detail_cols)


def outbound_calls(sources: Sources) -> DataFrame:
    """Return call facts for outbound calls, which do not need the originator log."""
    if sources.resolved_calls is None:
        sources = sources.replace(originators=sources["originators"].filter("false"))
    return _resolve_filtered_calls(sources, expr(f"call_type = {OUTBOUND}"))


def cc90_calls(sources: Sources, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Return call facts for CC90 calls: answered calls with a long leg."""
    return answered_calls(sources, detail_cols).filter("cc90 = 1")


def _resolve_filtered_calls(
    sources: Sources, predicate: Column, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Resolve calls, filtering before the first shuffle as the optimizer may miss the pushdown."""
    if sources.resolved_calls is not None:
        return sources.resolved_calls.filter(predicate)
    return resolve_calls(
        sources.replace(calls=sources["calls"].filter(predicate)), detail_cols
    )


def classify_dialer(sources: Sources) -> DataFrame:
    """Classify every logged call, countable or not, as auto-dialled (1) or not (2)."""
    manual_flags = (
        sources["originators"]
        .groupBy(expr("v_call_log_id AS call_id"))
        .agg(*named(manual=1 - F.min(flag(is_dialer(sources.rules)))))
    )
    calls = deduplicate_by_key(
        sources["calls"].selectExpr("id AS call_id", "call_type"), "call_id"
    )
    return calls.join(manual_flags, "call_id", "left").select(
        "call_id", *named(auto_1_manual_2=_dialer_code())
    )


def _dialer_code() -> Column:
    """Return 1 for an outbound call that has originators, all of them automated; otherwise 2."""
    return expr(f"if(call_type = {OUTBOUND} AND manual = 0, 1, 2)")


def expand_legs(sources: Sources) -> DataFrame:
    """Pair each originator row of a countable call with each of its dial rows."""
    rules = sources.rules
    legs = call_headers(sources["calls"], rules).select(
        "call_id", "call_type", "is_answered"
    )
    for role, party_key in (("originators", "originator_id"), ("dials", "dialed_id")):
        leg_log = sources[role].withColumnRenamed("v_call_log_id", "call_id")
        contacts = sources["contacts"].selectExpr(
            f"id AS {party_key}", f"id AS known_{party_key}"
        )
        with_contacts = lookup_join(
            leg_log, contacts, party_key, "left", spread_by="call_id"
        )
        legs = one_to_many_join(legs, with_contacts, "call_id", basis=leg_log)
    return legs.select(
        expr("* EXCEPT (is_answered, known_originator_id, known_dialed_id)"),
        *named(
            contact_id=f"if(call_type = {INBOUND}, known_originator_id, known_dialed_id)",
            leg_cc90=col("is_answered") * flag(is_long_leg(rules)),
        ),
    )
