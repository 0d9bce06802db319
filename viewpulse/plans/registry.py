"""Named table-folder queries, for the command line and the test suite."""

from __future__ import annotations

from viewpulse.plans import features as F_
from viewpulse.plans import history as H_
from viewpulse.plans import ingest as I_
from viewpulse.plans import reports as R_

QUERIES = {
    "trend_labels": F_.trend_labels,
    "approx_trend_labels": F_.approx_trend_labels,
    "trend_threshold": F_.trend_threshold,
    "bucket_edges": F_.bucket_edges,
    "approx_bucket_edges": F_.approx_bucket_edges,
    "days_to_peak": F_.days_to_peak,
    "peak_view_count": F_.peak_view_count,
    "join_snapshots": F_.join_snapshots,
    "valid_snapshots": F_.valid_snapshots,
    "video_ages": F_.video_ages,
    "parse_timestamps": F_.parse_timestamps,
    "clean_text": F_.clean_text,
    "duration_seconds": F_.duration_seconds,
    "title_tag_features": F_.title_tag_features,
    "build_features": F_.build_features,
    "build_corpus": F_.build_corpus,
    "view_deltas": F_.view_deltas,
    "counter_regressions": F_.counter_regressions,
    "daily_last_snapshot": F_.daily_last_snapshot,
    "latest_counters": F_.latest_counters,
    "views_at_age": F_.views_at_age,
    "orphan_snapshots": F_.orphan_snapshots,
    "snapshot_duplicates": F_.snapshot_duplicates,
    "videos_without_snapshots": F_.videos_without_snapshots,
    "scan_video_table": F_.scan_video_table,
    "scan_snapshot_table": F_.scan_snapshot_table,
    "existing_video_ids": F_.existing_video_ids,
    "chart_items": I_.chart_items,
    "regional_charts": I_.regional_charts,
    "top_trending": I_.top_trending,
    "trending_ids": I_.trending_ids,
    "new_video_ids": I_.new_video_ids,
    "tracked_video_ids": I_.tracked_video_ids,
    "distinct_channel_ids": I_.distinct_channel_ids,
    "restrict_counters_to_tracked": I_.restrict_counters_to_tracked,
    "flatten_videos": I_.flatten_videos,
    "flatten_channels": I_.flatten_channels,
    "flatten_counters": I_.flatten_counters,
    "flatten_comments": I_.flatten_comments,
    "top_comments": I_.top_comments,
    "ingest_rejects": I_.ingest_rejects,
    "enrich_with_channels": I_.enrich_with_channels,
    "enrich_with_comments": I_.enrich_with_comments,
    "lexicon_scores": I_.lexicon_scores,
    "score_sentiment": I_.score_sentiment,
    "summarize_comments": I_.summarize_comments,
    "build_video_details": I_.build_video_details,
    "chart_residency": I_.chart_residency,
    "multi_region_trending": I_.multi_region_trending,
    "chart_spread": I_.chart_spread,
    "time_to_first_chart": I_.time_to_first_chart,
    "approx_distinct_trending": I_.approx_distinct_trending,
    "unpolled_stored_videos": I_.unpolled_stored_videos,
    "channel_trend_summary": R_.channel_trend_summary,
    "category_trend_summary": R_.category_trend_summary,
    "sentiment_by_bucket": R_.sentiment_by_bucket,
    "text_cleaning_loss": R_.text_cleaning_loss,
    "tag_frequencies": R_.tag_frequencies,
    "weekly_tag_trends": R_.weekly_tag_trends,
    "approx_top_tags": R_.approx_top_tags,
    "corpus_vocabulary": R_.corpus_vocabulary,
    "train_trend_classifier": R_.train_trend_classifier,
    "predict_days_to_peak": R_.predict_days_to_peak,
    "trend_classifier_quality": R_.trend_classifier_quality,
    "days_to_peak_quality": R_.days_to_peak_quality,
    "early_training_set": R_.early_training_set,
    "view_velocity": R_.view_velocity,
    "channel_history": R_.channel_history,
    "chart_runs": H_.chart_runs,
    "chart_survival": H_.chart_survival,
    "shared_chart_time": H_.shared_chart_time,
    "trend_report": H_.trend_report,
    "rolling_distinct_trending": H_.rolling_distinct_trending,
    "snapshot_channel_counts": H_.snapshot_channel_counts,
    "view_growth_phases": H_.view_growth_phases,
    "leading_tags": H_.leading_tags,
}
