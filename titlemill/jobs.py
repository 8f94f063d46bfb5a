"""Registry of the jobs available on the command line, keyed by name."""

from __future__ import annotations

from titlemill.plans import (
    audits,
    dataset,
    estimates,
    explore,
    features,
    handover,
    loads,
    prediction,
    refresh,
    regression,
    reports,
    residuals,
    scorecards,
    stored,
    studies,
    track_records,
    upload_merge,
    uploads,
)
from titlemill.streaming import entities, links, titles

_JOBS = (
    loads.load_warehouse,
    loads.load_titles,
    loads.load_genres,
    loads.load_entities,
    loads.load_companies,
    loads.load_entity_masters,
    loads.load_credits,
    loads.load_characters,
    loads.load_voice_actors,
    loads.backfill_casting_titles,
    loads.load_titles_last_wins,
    refresh.refresh_warehouse,
    refresh.title_upsert_log,
    refresh.append_character_links,
    refresh.extend_genre_dictionary,
    refresh.refresh_features,
    stored.check_warehouse,
    stored.quarantine_summary,
    stored.run_sql,
    features.build_features,
    features.export_features,
    track_records.track_record_features,
    reports.report_by_type,
    reports.report_by_genre_count,
    reports.report_top_studios,
    reports.report_best_studios,
    reports.report_by_cast_size,
    audits.profile_raw_tables,
    audits.constraint_violations,
    audits.orphan_links,
    audits.link_load_funnel,
    audits.entity_conflicts,
    audits.coercion_losses,
    audits.undated_titles,
    audits.validate_start_dates,
    audits.preview_raw_tables,
    uploads.infer_upload_schemas,
    uploads.read_title_uploads,
    uploads.read_character_uploads,
    uploads.bulk_load_characters,
    upload_merge.apply_uploads,
    handover.export_titles_csv,
    handover.publish_to_database,
    handover.dataset_from_database,
    handover.publish_warehouse,
    explore.describe_features,
    explore.popularity_box,
    explore.popularity_box_by_type,
    explore.popularity_outliers,
    explore.popularity_by_year,
    explore.correlation_matrix,
    explore.popularity_scatter,
    explore.producer_trend_line,
    explore.bootstrap_trend_band,
    explore.run_exploration,
    dataset.make_dataset,
    dataset.standardize_features,
    regression.ols_coefficients,
    regression.ols_fit_stats,
    regression.variance_inflation,
    regression.ridge_coefficients,
    regression.ridge_grid_search,
    regression.score_model,
    regression.ols_interactions,
    regression.ols_by_type_and_year,
    regression.backtest_by_year,
    regression.backward_elimination,
    regression.prune_collinear_features,
    regression.tuned_ridge_coefficients,
    residuals.ols_residuals,
    residuals.residual_tests,
    residuals.residuals_vs_fitted,
    residuals.residual_qq,
    residuals.residual_histogram,
    residuals.residual_density,
    residuals.actual_vs_predicted,
    residuals.influential_titles,
    residuals.studios_beating_model,
    residuals.error_by_segment,
    prediction.linear_predictions,
    prediction.forest_predictions,
    prediction.forest_importance,
    prediction.forest_score_response,
    prediction.forest_actual_vs_predicted,
    studies.train_and_report,
    studies.refine_ols,
    studies.compare_models,
    studies.run_study,
    studies.study_from_export,
    scorecards.genre_scorecard,
    scorecards.genre_pairs,
    scorecards.top_titles_per_genre,
    scorecards.company_scorecard,
    scorecards.studio_producer_pairs,
    scorecards.voice_actor_scorecard,
    scorecards.dub_coverage,
    scorecards.casting_fanout,
    scorecards.franchise_groups,
    estimates.approx_audience_quantiles,
    estimates.approx_studio_cast,
    estimates.approx_hot_keys,
    titles.stream_titles,
    titles.stream_type_report,
    titles.stream_predictions,
    entities.stream_entity_masters,
    links.stream_genres,
    links.stream_credits,
    links.stream_castings,
    links.stream_intake_audit,
)

JOBS = {job.__name__: job for job in _JOBS}
