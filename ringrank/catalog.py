"""Registry of the batch and streaming jobs that can be run by name from the command line."""

from ringrank.jobs import archive, scoring
from ringrank.plans import (
    backtest,
    calling,
    calls,
    conversion,
    features,
    identity,
    journeys,
    leads,
    model_inputs,
    quality,
    queues,
    sketches,
)
from ringrank.streaming.alerts import RedialBursts, UnreturnedInbounds
from ringrank.streaming.calls import (
    CallFacts,
    HourlyCallVolume,
    LateDialLegs,
    SaleAttribution,
)
from ringrank.streaming.leads import ContactState, LeadIntake, LeadScores
from ringrank.training import cc90, outcomes, promotion, selection, territories

_BATCH_FUNCTIONS = (
    scoring.score_leads,
    scoring.score_run_export,
    scoring.score_backfill,
    archive.cc90_call_archive,
    archive.call_log_screening,
    calls.call_facts,
    calls.call_legs,
    calls.dialer_classification,
    calls.call_ordinals,
    calls.call_running_totals,
    calls.tag_fanout_totals,
    calls.call_cc90_recency,
    calls.prior_cc90_counts,
    calls.call_calendar_ages,
    calls.first_response_hours,
    calls.contact_call_totals,
    calls.sale_attribution,
    calls.call_history,
    leads.contact_dimensions,
    leads.lead_channel_class,
    leads.campaign_subject_flags,
    leads.lead_form_fields,
    leads.external_lead_profiles,
    features.call_features,
    features.lead_snapshot,
    features.scoring_features,
    features.filled_lead_metrics,
    features.next_call_features,
    model_inputs.roll_up_dummies,
    model_inputs.aligned_feature_matrix,
    model_inputs.model_input_coverage,
    model_inputs.unscored_leads,
    model_inputs.tag_fanout_score_shift,
    queues.lead_score_ranking,
    queues.approx_score_cutoffs,
    queues.call_queue_top_leads,
    queues.neglected_leads,
    queues.best_call_hour_per_lead,
    queues.daily_call_plan,
    queues.model_decile_migration,
    queues.lead_score_reasons,
    backtest.backtest_model_metrics,
    backtest.backtest_gain_table,
    backtest.feature_drift_report,
    quality.source_load_audit,
    quality.source_link_audit,
    quality.out_of_order_calls,
    quality.attribution_clock_check,
    identity.unmatched_call_recovery,
    identity.duplicate_contact_clusters,
    calling.cc90_rate_by_hour_weekday,
    calling.attempt_yield_curve,
    calling.dialer_weekly_performance,
    calling.agent_leaderboard,
    calling.provider_outage_days,
    calling.missed_inbound_callbacks,
    conversion.speed_to_lead_conversion,
    conversion.channel_funnel,
    conversion.lead_attribute_conversion,
    conversion.tag_call_outcomes,
    conversion.cohort_conversion,
    conversion.effort_to_close,
    journeys.multi_touch_attribution,
    sketches.approx_rolling_reach,
    sketches.approx_talk_quantiles,
    sketches.approx_frequent_callers,
    cc90.train_cc90_model,
    cc90.retrain_and_rescore_leads,
    cc90.calibrate_lead_scores,
    promotion.model_promotion_gate,
    selection.select_cc90_features_and_settings,
    outcomes.train_lead_close_model,
    outcomes.train_closing_call_model,
    outcomes.train_talk_time_model,
    territories.lead_territories,
)

# Each job takes a SparkSession and the input table folder, and returns a DataFrame.
BATCH_JOBS = {job.__name__: job for job in _BATCH_FUNCTIONS}

STREAM_JOBS = {
    "call_facts": CallFacts,
    "late_dial_legs": LateDialLegs,
    "hourly_call_volume": HourlyCallVolume,
    "sale_attribution": SaleAttribution,
    "lead_intake": LeadIntake,
    "contact_state": ContactState,
    "lead_scores": LeadScores,
    "redial_bursts": RedialBursts,
    "unreturned_inbounds": UnreturnedInbounds,
}
