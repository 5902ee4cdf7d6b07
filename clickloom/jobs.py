"""Registry of jobs by name. Each job takes a Spark session and an input path, and returns a DataFrame."""

from clickloom.attribution import credit, journeys, learned, markov, rules
from clickloom.identity import persons, resolution, restatement
from clickloom.learning import predictions, segments
from clickloom.plans import (
    builds,
    corrections,
    late_data,
    publishing,
    refreshes,
    runs,
    views,
)
from clickloom.quality import freshness, keys, orphans, tagging, volumes
from clickloom.reports import (
    estimates,
    funnels,
    pages,
    sequences,
    sessions,
    traffic,
    users,
)
from clickloom.sources import channel_rules, clean_logs, exports
from clickloom.streaming import facts, monitors

JOBS = {
    job.__name__: job
    for job in (
        builds.events_fact_build,
        builds.pageview_sessions_fact_build,
        builds.sessions_fact_build,
        builds.session_conversions_all_events,
        builds.funnel_change_full_refresh,
        builds.fact_unique_tests,
        builds.warehouse_build_all,
        refreshes.events_fact_incremental,
        refreshes.pageview_sessions_fact_incremental,
        refreshes.sessions_fact_incremental,
        refreshes.active_users_since_mark,
        refreshes.incremental_drift_audit,
        runs.warehouse_refresh,
        runs.warehouse_refresh_restart,
        late_data.warehouse_late_data_refresh,
        late_data.warehouse_identity_refresh,
        late_data.warehouse_build_from_exports,
        corrections.channel_rules_change_relabel,
        corrections.warehouse_user_erasure,
        publishing.warehouse_published_tables,
        views.events_staged,
        views.pageviews_staged,
        views.sessions_staged,
        publishing.pageviews_day_partitioned_upsert,
        publishing.events_distributed_sorted_table,
        publishing.event_tables_split,
        publishing.session_event_pivot_discovered,
        exports.load_exports,
        channel_rules.load_channel_rules,
        clean_logs.clean_logs_build,
        freshness.source_freshness,
        freshness.sync_delivery_profile,
        keys.source_key_tests,
        keys.source_test_failures,
        orphans.source_orphans,
        tagging.funnel_config_check,
        tagging.utm_tag_audit,
        tagging.unattributed_referrers,
        volumes.event_volume_anomalies,
        persons.duplicate_identities,
        persons.identity_chain_resolution,
        persons.identity_graph_components,
        resolution.identity_resolved_events,
        restatement.identity_merge_refresh,
        estimates.approx_active_users,
        estimates.approx_session_duration_quantiles,
        estimates.approx_heavy_pages,
        estimates.approx_channel_overlap,
        funnels.funnel_step_report,
        funnels.funnel_ordered_in_session,
        funnels.funnel_across_sessions,
        funnels.funnel_by_channel_device,
        funnels.funnel_step_timing,
        funnels.funnel_drop_off_pages,
        funnels.abandoned_carts,
        pages.landing_page_bounce,
        pages.page_transitions,
        pages.page_dwell_and_exit,
        sequences.frequent_event_sequences,
        sessions.session_duration_daily,
        sessions.server_events_sessionized,
        sessions.mobile_sessionization,
        sessions.session_reconciliation,
        traffic.channel_conversion_report,
        traffic.geo_session_rollup,
        traffic.campaign_performance,
        traffic.acquisition_channel_value,
        users.user_summary,
        users.retention_cohorts,
        users.rolling_active_users,
        users.heavy_users,
        users.sessions_to_first_conversion,
        credit.attribution_first_last_touch,
        credit.attribution_shapley,
        credit.attribution_multi_touch_revenue,
        credit.cross_device_conversions,
        journeys.touches_before_conversion,
        journeys.conversions_after_paid_touch,
        journeys.paid_touch_conversion_lag,
        journeys.conversion_paths,
        learned.attribution_learned_credit,
        markov.attribution_markov_removal,
        rules.channel_rule_mapping,
        rules.channel_rule_usage,
        predictions.conversion_propensity,
        predictions.return_visit_prediction,
        segments.user_segments,
        facts.stream_events_fact,
        facts.stream_pageview_sessions,
        facts.stream_sessions_fact,
        facts.stream_identity_restatement,
        monitors.stream_funnel_hourly,
        monitors.stream_channel_daily,
        monitors.stream_paid_touch_conversions,
    )
}
