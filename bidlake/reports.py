"""Registry of reports by name. Each takes a session and a scrape folder and returns a DataFrame."""

from __future__ import annotations

from bidlake.audit import competition, history, money, officers, scoped, timing
from bidlake.dataset import (
    bounds,
    checksums,
    conversions,
    ingest,
    manifest,
    recompress,
    release,
    reproduce,
    text_export,
    upsert,
    widen,
)
from bidlake.explore import across_tables, stored, summaries
from bidlake.models import anomalies, contract_value, peer_groups, sector, single_bid
from bidlake.network import identities, joint_awards, ties
from bidlake.quality import keys, profiles, validate
from bidlake.sketches import estimates
from bidlake.states import diagnostics, retag
from bidlake.streaming import monitoring, tables

# These also run on a converted tree, where they read the flattened columns and skip parsing.
ANALYSES = (
    summaries.state_year_summary,
    summaries.facet_counts,
    summaries.top_winners_by_state,
    summaries.sector_spend_growth,
    summaries.open_tenders_daily,
    across_tables.search_records,
    across_tables.tender_lifecycle,
    across_tables.listing_detail_agreement,
    profiles.column_population,
    profiles.json_key_census,
    profiles.unreadable_details,
    profiles.numeric_cleaning_audit,
    profiles.unparsed_time_shapes,
    conversions.preview_partitions,
    reproduce.partition_fingerprints,
    competition.single_bid_rates,
    competition.buyer_concentration,
    competition.repeat_winner_streaks,
    competition.winner_rotation,
    competition.bidder_peak_workload,
    officers.officer_winner_ties,
    money.split_purchases,
    money.values_below_limit,
    money.duplicate_awards,
    money.value_outliers,
    money.first_digit_test,
    money.year_end_rush,
    timing.short_bid_windows,
    timing.award_delays,
    timing.date_order_violations,
    timing.retendered_notices,
    timing.award_notice_as_of,
    history.awards_of_cancelled_tenders,
    identities.similar_bidder_names,
    identities.resolve_bidder_identities,
    ties.linked_bidder_groups,
    ties.buyer_bidder_rank,
    joint_awards.joint_award_cores,
    estimates.approx_distinct_winners,
    estimates.approx_value_quantiles,
    estimates.approx_frequent_winners,
    sector.predict_sector,
    single_bid.predict_single_bid,
    contract_value.estimate_contract_value,
    peer_groups.cluster_buyers,
    anomalies.award_anomaly_ranking,
)

# These require the raw scrape.
SCRAPE_JOBS = (
    conversions.convert_aoc_tenders,
    conversions.convert_aoc_details,
    conversions.convert_tenders,
    conversions.convert_tender_details,
    conversions.convert_dataset,
    conversions.convert_by_quarter,
    conversions.convert_smoke_run,
    conversions.partition_provenance,
    checksums.verify_source_checksums,
    ingest.ingest_export_files,
    text_export.load_text_landing,
    validate.validate_dataset,
    manifest.build_manifest,
    bounds.verify_dataset_bounds,
    recompress.recompress_dataset,
    reproduce.reproduce_dataset,
    reproduce.rebuild_byte_identical,
    release.release_dataset,
    upsert.upsert_rescrapes,
    upsert.diff_releases,
    widen.promote_json_key,
    keys.reconcile_partition_counts,
    keys.duplicate_keys,
    keys.sample_detail_rows,
    diagnostics.state_needle_usage,
    diagnostics.tag_organisation_states,
    diagnostics.suggest_state_synonyms,
    retag.retag_states,
    stored.read_one_partition,
    stored.explore_tenders,
    stored.custom_sql,
    history.tender_change_history,
    scoped.audit_by_filter,
    tables.stream_convert_details,
    tables.stream_distinct_awards,
    tables.stream_latest_tenders,
    monitoring.stream_scrape_quality,
    monitoring.stream_match_details,
    monitoring.stream_scrape_sessions,
)

REPORTS = {report.__name__: report for report in ANALYSES + SCRAPE_JOBS}
