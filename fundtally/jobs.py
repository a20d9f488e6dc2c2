"""Registry of all jobs."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from fundtally.plans.analyses.assessors import assessor_agreement, assessor_profiles
from fundtally.plans.analyses.challenges import (
    rating_quartiles,
    review_coverage,
    withdrawal_effect,
)
from fundtally.plans.analyses.funds import (
    campaign_overlap,
    fund_criteria_rollup,
    fund_participation,
    top_askers_by_fund,
)
from fundtally.plans.analyses.outcomes import (
    challenge_funnel,
    funded_ask_by_campaign,
    funding_rate_by_rating,
    passed_over_proposals,
    proposer_track_record,
)
from fundtally.plans.audits.funds import fund_total_reconciliation
from fundtally.plans.audits.ideas import (
    campaign_idea_counts,
    invalid_funding_requests,
    stage_count_reconciliation,
)
from fundtally.plans.audits.lookups import (
    challenge_label_mismatches,
    dangling_references,
    lookup_conflicts,
)
from fundtally.plans.audits.reviews import score_sheet_reconciliation, self_reviews
from fundtally.plans.audits.sheets import input_quality_report, vote_anomalies
from fundtally.plans.models.assessor_bias import (
    bias_adjusted_ratings,
    predict_assessor_rating,
)
from fundtally.plans.models.funding import predict_funding
from fundtally.plans.models.notes import predict_rating_from_note
from fundtally.plans.models.segments import assessor_segments
from fundtally.plans.models.suggestions import suggest_challenge
from fundtally.plans.network.collaboration import (
    collaboration_clusters,
    participant_influence,
)
from fundtally.plans.network.conflicts import (
    assessor_author_distance,
    bias_adjusted_rings,
    review_ring_detection,
)
from fundtally.plans.reports.assignment import assign_challenges, unmatched_entities
from fundtally.plans.reports.baseline import innovation_baseline, participant_roles
from fundtally.plans.reports.criteria import (
    criteria_score,
    proposal_mean_ratings,
    valid_assessments,
)
from fundtally.plans.reports.funded import (
    challenge_specific_funded,
    export_fund_sheets,
    fund_stats_funded,
    proposals_with_votes,
)
from fundtally.plans.reports.health import health_check
from fundtally.plans.reports.publication import publish_all_reports
from fundtally.plans.reports.refresh import refresh_changed_challenges
from fundtally.plans.reports.stages import campaign_stage_counts, fund_stats
from fundtally.plans.reports.top_proposals import (
    proposal_ranks,
    proposals_score,
    top_fraction_curve,
)
from fundtally.plans.service.campaigns import (
    campaign_history,
    merge_campaign_documents,
    merge_group_documents,
)
from fundtally.plans.service.downloads import (
    fetch_campaign_ideas,
    fetch_campaigns,
    fetch_fund_stats,
    health_check_from_service,
    innovation_baseline_from_service,
)
from fundtally.plans.service.ideas import (
    crawl_resume_points,
    decode_idea_pages,
    idea_stage_changes,
    replace_campaign_ideas,
)
from fundtally.plans.service.refresh import refresh_tables_from_service
from fundtally.plans.sketches.distributions import (
    approx_ask_quantiles,
    approx_top_fraction_mean,
)
from fundtally.plans.sketches.people import (
    approx_busiest_assessors,
    approx_participants,
)
from fundtally.plans.uploads.deliveries import (
    assign_challenges_to_files,
    criteria_score_from_files,
)
from fundtally.plans.uploads.headers import check_upload_headers
from fundtally.plans.uploads.loads import (
    load_assessment_files,
    load_lookup_files,
    load_voting_files,
)
from fundtally.plans.uploads.merges import merge_proposal_scores, merge_withdrawals
from fundtally.plans.uploads.whole_deliveries import load_whole_deliveries
from fundtally.streaming.campaigns import (
    stream_campaign_health,
    stream_participant_counts,
)
from fundtally.streaming.proposals import (
    stream_assign_challenges,
    stream_funded_by_challenge,
)
from fundtally.streaming.reviews import (
    stream_criteria_score,
    stream_daily_reviews,
    stream_latest_reviews,
)
from fundtally.streaming.withdrawals import stream_withdrawal_corrections

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "Reports": (
        criteria_score,
        proposals_score,
        health_check,
        challenge_specific_funded,
        fund_stats_funded,
        innovation_baseline,
        assign_challenges,
        fund_stats,
        publish_all_reports,
        export_fund_sheets,
        refresh_changed_challenges,
        valid_assessments,
        proposal_mean_ratings,
        proposal_ranks,
        top_fraction_curve,
        proposals_with_votes,
        unmatched_entities,
        campaign_stage_counts,
        participant_roles,
    ),
    "Campaign service": (
        innovation_baseline_from_service,
        fetch_campaigns,
        fetch_campaign_ideas,
        fetch_fund_stats,
        decode_idea_pages,
        crawl_resume_points,
        merge_campaign_documents,
        replace_campaign_ideas,
        campaign_history,
        idea_stage_changes,
        merge_group_documents,
        health_check_from_service,
        refresh_tables_from_service,
    ),
    "Uploads": (
        load_assessment_files,
        load_voting_files,
        load_lookup_files,
        load_whole_deliveries,
        check_upload_headers,
        merge_proposal_scores,
        merge_withdrawals,
        assign_challenges_to_files,
        criteria_score_from_files,
    ),
    "Audits": (
        campaign_idea_counts,
        invalid_funding_requests,
        input_quality_report,
        lookup_conflicts,
        dangling_references,
        score_sheet_reconciliation,
        stage_count_reconciliation,
        vote_anomalies,
        challenge_label_mismatches,
        self_reviews,
        fund_total_reconciliation,
    ),
    "Analyses": (
        fund_criteria_rollup,
        challenge_funnel,
        funded_ask_by_campaign,
        funding_rate_by_rating,
        passed_over_proposals,
        withdrawal_effect,
        review_coverage,
        rating_quartiles,
        assessor_profiles,
        assessor_agreement,
        fund_participation,
        proposer_track_record,
        top_askers_by_fund,
        campaign_overlap,
    ),
    "Estimates": (
        approx_participants,
        approx_ask_quantiles,
        approx_top_fraction_mean,
        approx_busiest_assessors,
    ),
    "Network": (
        collaboration_clusters,
        participant_influence,
        assessor_author_distance,
        review_ring_detection,
        bias_adjusted_rings,
    ),
    "Models": (
        bias_adjusted_ratings,
        predict_funding,
        predict_rating_from_note,
        predict_assessor_rating,
        assessor_segments,
        suggest_challenge,
    ),
    "Streams": (
        stream_criteria_score,
        stream_daily_reviews,
        stream_withdrawal_corrections,
        stream_latest_reviews,
        stream_assign_challenges,
        stream_campaign_health,
        stream_funded_by_challenge,
        stream_participant_counts,
    ),
}

JOBS = {job.__name__: job for topic in JOBS_BY_TOPIC.values() for job in topic}


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB query equivalent to the job with default settings, if one exists next to the job's module."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
