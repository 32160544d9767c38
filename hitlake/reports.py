"""Registry of reports whose only required input is the request log, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hitlake.learning import clusters, outliers, routes
from hitlake.operators import (
    backends,
    clients,
    content,
    detections,
    efficiency,
    investigations,
    monitoring,
    responses,
    sketches,
    summaries,
    traffic,
)

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        traffic.request_summary,
        traffic.daily_requests,
        traffic.busiest_days,
        traffic.busiest_hours,
        traffic.top_ips_by_bytes,
        traffic.top_ips_by_requests,
        traffic.top_urls,
        traffic.status_distribution,
        traffic.method_distribution,
        traffic.ssl_usage,
        traffic.browser_distribution,
        traffic.bot_traffic,
        responses.failed_requests,
        responses.error_distribution,
        responses.error_spikes,
        responses.explain_error_spikes,
        responses.large_responses,
        responses.top_large_responses,
        responses.abnormal_sizes,
        backends.upstream_latency,
        backends.upstream_outages,
        monitoring.source_silences,
        monitoring.traffic_anomalies,
        efficiency.latency_breakdown,
        efficiency.connection_reuse,
        efficiency.compression_savings,
        efficiency.error_budget_burn,
        detections.security_threats,
        detections.sql_injection,
        detections.directory_traversal,
        detections.decoded_attack_scan,
        detections.weak_ssl,
        detections.suspicious_methods,
        detections.suspicious_agents,
        detections.suspicious_agent_values,
        detections.rate_limit_offenders,
        detections.failed_auth,
        detections.ip_range_activity,
        detections.client_uris,
        investigations.findings,
        investigations.auth_breakthroughs,
        investigations.targeted_accounts,
        investigations.downloads_after_probes,
        investigations.attack_campaigns,
        clients.client_sessions,
        clients.peak_request_rates,
        content.path_tree_traffic,
        content.query_parameter_usage,
        content.broken_links,
        content.page_importance,
        summaries.daily_site_report,
        sketches.approx_upstream_percentiles,
        sketches.approx_heavy_hitters,
        clusters.cluster_client_behaviour,
        routes.learn_url_templates,
        outliers.score_unusual_clients,
    )
}
