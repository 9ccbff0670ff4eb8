"""Queries agree with their plain SQL statements run on DuckDB over the same tables."""

from __future__ import annotations

import pytest
from table_rows import duckdb_rows, normalise

from aerolake.plans import (fleet, fleet_sql, fusion, fusion_sql, registry, registry_sql, sightings, sightings_sql,
                            submissions, submissions_sql)

CASES = [
    (sightings.observations_in_range, sightings_sql.OBSERVATIONS_IN_RANGE_SQL),
    (sightings.blank_filled_attributes, sightings_sql.BLANK_FILLED_ATTRIBUTES_SQL),
    (sightings.identity_changes, sightings_sql.IDENTITY_CHANGES_SQL),
    (sightings.aircraft_activity, sightings_sql.AIRCRAFT_ACTIVITY_SQL),
    (registry.sightings_registry_fusion, sightings_sql.SIGHTINGS_REGISTRY_FUSION_SQL),
    (fleet.fleet_report, fleet_sql.FLEET_REPORT_SQL),
    (sightings.distinct_signatures, sightings_sql.DISTINCT_SIGNATURES_SQL),
    (fleet.type_labels, fleet_sql.TYPE_LABELS_SQL),
    (fleet.fleet_by_type, fleet_sql.FLEET_BY_TYPE_SQL),
    (fleet.wifi_summary, fleet_sql.WIFI_SUMMARY_SQL),
    (fleet.catalog_search, fleet_sql.CATALOG_SEARCH_SQL),
    (fleet.flight_records, fleet_sql.FLIGHT_RECORDS_SQL),
    (fleet.fleet_aircraft_seen, fleet_sql.FLEET_AIRCRAFT_SEEN_SQL),
    (fleet.latest_aircraft_per_day, fleet_sql.LATEST_AIRCRAFT_PER_DAY_SQL),
    (fleet.connectivity_tiers, fleet_sql.CONNECTIVITY_TIERS_SQL),
    (fleet.cabin_seat_counts, fleet_sql.CABIN_SEAT_COUNTS_SQL),
    (fleet.aircraft_type_parts, fleet_sql.AIRCRAFT_TYPE_PARTS_SQL),
    (fleet.stale_aircraft, fleet_sql.STALE_AIRCRAFT_SQL),
    (fleet.fleet_dry_run, fleet_sql.FLEET_DRY_RUN_SQL),
    (fleet.fleet_changes, fleet_sql.FLEET_CHANGES_SQL),
    (fleet.sorted_catalog, fleet_sql.SORTED_CATALOG_SQL),
    (fleet.fleet_by_config, fleet_sql.FLEET_BY_CONFIG_SQL),
    (fleet.stale_preview, fleet_sql.STALE_PREVIEW_SQL),
    (fleet.update_summary, fleet_sql.UPDATE_SUMMARY_SQL),
    (fleet.fleet_catalog_export, fleet_sql.FLEET_CATALOG_EXPORT_SQL),
    (fleet.fleet_change_log, fleet_sql.FLEET_CHANGE_LOG_SQL),
    (fleet.catalog_violations, fleet_sql.CATALOG_VIOLATIONS_SQL),
    (registry.align_snapshot_columns, registry_sql.ALIGN_SNAPSHOT_COLUMNS_SQL),
    (registry.flatten_registry, registry_sql.FLATTEN_REGISTRY_SQL),
    (registry.registry_airframe_keys, registry_sql.REGISTRY_AIRFRAME_KEYS_SQL),
    (submissions.submission_records, submissions_sql.SUBMISSION_RECORDS_SQL),
    (submissions.contributor_names, submissions_sql.CONTRIBUTOR_NAMES_SQL),
    (submissions.contributor_uuids, submissions_sql.CONTRIBUTOR_UUIDS_SQL),
    (submissions.intake_payloads, submissions_sql.INTAKE_PAYLOADS_SQL),
    (submissions.submission_violations, submissions_sql.SUBMISSION_VIOLATIONS_SQL),
    (submissions.batch_routing, submissions_sql.BATCH_ROUTING_SQL),
    (submissions.submission_tags, submissions_sql.SUBMISSION_TAGS_SQL),
    (submissions.tag_registry, submissions_sql.TAG_REGISTRY_SQL),
    (submissions.undeclared_tags, submissions_sql.UNDECLARED_TAGS_SQL),
    (submissions.tag_type_conflicts, submissions_sql.TAG_TYPE_CONFLICTS_SQL),
    (submissions.grouped_submissions, submissions_sql.GROUPED_SUBMISSIONS_SQL),
    (submissions.submission_stats, submissions_sql.SUBMISSION_STATS_SQL),
    (submissions.submission_release_columns, submissions_sql.SUBMISSION_RELEASE_COLUMNS_SQL),
    (registry.registry_date_regressions, registry_sql.REGISTRY_DATE_REGRESSIONS_SQL),
    (registry.registry_ownership_periods, registry_sql.REGISTRY_OWNERSHIP_PERIODS_SQL),
    (sightings.flight_log, sightings_sql.FLIGHT_LOG_SQL),
    (fleet.fleet_wifi_rollout, fleet_sql.FLEET_WIFI_ROLLOUT_SQL),
    (submissions.community_tags_as_of, submissions_sql.COMMUNITY_TAGS_AS_OF_SQL),
    (submissions.contributor_leaderboard, submissions_sql.CONTRIBUTOR_LEADERBOARD_SQL),
    (fusion.fused_airframes, fusion_sql.FUSED_AIRFRAMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert normalise(query(spark, root).collect()) == normalise(duckdb_rows(root, sql))
