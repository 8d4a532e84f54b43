"""Registry of the batch and streaming jobs exposed by the CLI, keyed by name."""

from offerrank.lists import backtests, deliveries, nearby, neighbours, profile
from offerrank.models import (
    boosting_studies,
    comparison,
    factors,
    forest_studies,
    propensity,
    runs,
    segments,
)
from offerrank.plans import (
    content,
    counters,
    history,
    labels,
    negatives,
    offer_features,
    offers,
    positives,
    users,
    visit,
    wide_tables,
)
from offerrank.reports import (
    activity,
    assumptions,
    flows,
    purchase_graph,
    quality,
    sketches,
    training_data,
)
from offerrank.sources import offer_files
from offerrank.streaming import (
    aggregates,
    purchases,
    scoring,
    sessions,
    view_labels,
    visit_log,
)

BATCH_JOBS = {
    job.__name__: job
    for job in (
        offer_files.offer_file_ingest,
        users.located_users,
        offers.clean_offers,
        offers.offer_listings,
        offer_features.offer_area_counts,
        offer_features.one_hot_aligned,
        offer_features.offer_feature_vectors,
        positives.positive_examples,
        negatives.negative_examples,
        negatives.negative_pool_sizes,
        negatives.offer_member_reach,
        content.content_training_set,
        content.content_candidates,
        counters.visit_counters,
        visit.visit_training_set,
        visit.visit_candidates,
        wide_tables.content_wide_tables,
        wide_tables.visit_wide_tables,
        labels.visit_pair_labels,
        labels.balanced_class_weights,
        labels.shuffled_training_rows,
        history.prior_visit_features,
        history.offer_demand_as_of,
        history.user_activity_features,
        runs.forest_recommendations,
        runs.boosted_recommendations,
        runs.visit_recommendations,
        runs.scored_model_delivery,
        forest_studies.forest_validation_scores,
        forest_studies.forest_feature_importance,
        forest_studies.saved_model_scoring,
        boosting_studies.boosting_loss_curve,
        boosting_studies.content_boosting_loss_curve,
        boosting_studies.boosting_parameter_search,
        boosting_studies.counter_leak_ablation,
        comparison.model_map_comparison,
        propensity.purchase_propensity_logit,
        factors.latent_factor_top10,
        segments.user_taste_segments,
        nearby.nearest_offer_lists,
        nearby.daily_eligible_lists,
        profile.content_profile_top10,
        profile.cold_start_top10,
        profile.blended_top10,
        profile.offer_exposure,
        neighbours.similar_past_offers,
        neighbours.co_purchased_offers,
        neighbours.approx_lookalike_users,
        backtests.holdout_map_at_10,
        backtests.weekly_map_backtest,
        deliveries.delivered_lists_audit,
        deliveries.delivered_lists_map,
        deliveries.delivery_comparison,
        quality.source_integrity_report,
        quality.untranslated_terms,
        quality.category_value_counts,
        quality.label_source_reconciliation,
        assumptions.inferred_homes,
        assumptions.doubtful_negatives,
        assumptions.coordinate_rounding_effect,
        training_data.time_split_class_balance,
        training_data.candidate_coverage,
        training_data.train_serving_drift,
        training_data.radius_tradeoff,
        training_data.baseline_score_metrics,
        activity.conversion_by_distance,
        activity.offer_funnel,
        activity.purchase_lead_time,
        flows.area_purchase_flows,
        sketches.approx_audience_sizes,
        sketches.approx_feature_quantiles,
        sketches.approx_hot_keys,
        purchase_graph.offer_walk_rank,
        purchase_graph.purchase_graph_components,
    )
}

STREAM_JOBS = {
    "visit_ingest": visit_log.VisitIngest,
    "retained_visits": visit_log.RetainedVisits,
    "pair_counters": aggregates.PairCounters,
    "offer_demand": aggregates.OfferDemand,
    "visit_sessions": sessions.VisitSessions,
    "view_labels": view_labels.ViewLabels,
    "positive_pairs": purchases.PositivePairs,
    "list_refresh": purchases.ListRefresh,
    "visit_scoring": scoring.VisitScoring,
}
