"""All jobs by name. Each takes a session and a source of tables, and returns a DataFrame."""

from sprintgauge.maintenance import (
    audits,
    issue_tables,
    metric_tables,
    plan_sheets,
    snapshot_feed,
)
from sprintgauge.models import (
    spillover_risk,
    sprint_outcome,
    story_points,
    themes,
    velocity,
)
from sprintgauge.plans import (
    alerts,
    estimates,
    issues,
    links,
    metrics,
    scorecards,
    sprint_profile,
    staffing,
    trends,
)
from sprintgauge.reports import (
    commentary,
    contexts,
    ingest_run,
    mail_runs,
    pages,
    prompts,
    replies,
    routing,
    scorecard_insights,
)
from sprintgauge.streaming import live_issues, live_load, monitors

_JOBS = (
    metrics.planned_issue_rows,
    metrics.sprint_metrics,
    metrics.manager_metrics,
    metrics.manager_sprint_analysis,
    metrics.most_recent_sprint,
    metrics.member_sprint_metrics,
    metrics.member_allocation,
    metrics.sprint_metrics_corrected,
    scorecards.member_points_performance,
    scorecards.completion_leaderboard,
    scorecards.scorecard_members,
    scorecards.team_scorecard,
    alerts.capacity_insights,
    alerts.team_observations,
    alerts.member_overload_alerts,
    issues.latest_issue_detail,
    issues.manager_issue_detail,
    issues.assignee_rollup,
    issues.release_readiness,
    sprint_profile.sprint_calendar,
    sprint_profile.status_distribution,
    sprint_profile.priority_distribution,
    sprint_profile.spillover_summary,
    sprint_profile.primary_component,
    sprint_profile.sprint_labels,
    sprint_profile.workload_distribution,
    sprint_profile.blocked_issues,
    sprint_profile.scope_change_points,
    sprint_profile.bug_story_ratio,
    sprint_profile.high_priority_progress,
    sprint_profile.sprint_focus_terms,
    staffing.unplanned_work,
    staffing.idle_capacity,
    staffing.manager_card_reconciliation,
    staffing.reporting_line_rollup,
    staffing.chronic_overallocation,
    staffing.workload_rebalancing,
    trends.sprint_burndown,
    trends.sprint_predictability,
    trends.velocity_trend,
    trends.time_in_status,
    trends.spillover_journeys,
    links.issue_dependencies,
    links.blocker_impact,
    links.dependency_schedule_risk,
    links.epic_hierarchy_rollup,
    links.person_identity_groups,
    estimates.approx_org_activity,
    estimates.approx_lead_time_percentiles,
    estimates.approx_frequent_labels,
    contexts.report_contexts,
    routing.routing_rule_audit,
    routing.unrouted_sprints,
    routing.contact_gaps,
    prompts.insight_requests,
    replies.model_reply_insights,
    commentary.model_commentary,
    commentary.refresh_commentary,
    pages.report_pages,
    mail_runs.sprint_mail_run,
    mail_runs.manager_mail_run,
    mail_runs.manager_sprint_mail_run,
    mail_runs.combined_mail_run,
    mail_runs.sprint_summary_test_run,
    mail_runs.mail_run_resume,
    mail_runs.sprint_review_run,
    ingest_run.ingest_to_outbox_run,
    scorecard_insights.scorecard_insight_run,
    snapshot_feed.snapshot_feed_load,
    plan_sheets.plan_sheet_load,
    plan_sheets.capacity_plan_upsert,
    issue_tables.current_issues_merge,
    issue_tables.issue_state_history,
    metric_tables.sprint_metrics_refresh,
    metric_tables.sprint_metrics_backfill,
    audits.snapshot_quality_audit,
    audits.snapshot_freshness,
    audits.plan_conflicts,
    live_issues.stream_current_issues,
    live_issues.stream_status_changes,
    live_load.stream_sprint_load,
    live_load.stream_overload_alerts,
    live_load.overload_alert_log,
    monitors.stream_extraction_volume,
    monitors.stream_model_health,
    spillover_risk.spillover_risk_model,
    story_points.story_point_estimator,
    velocity.velocity_forecast,
    sprint_outcome.sprint_outcome_forecast,
    themes.issue_theme_clusters,
)

JOBS = {job.__name__: job for job in _JOBS}
