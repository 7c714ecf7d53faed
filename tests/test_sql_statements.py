"""Every job that can be stated in SQL equals its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pawprint.plans import audience, evaluation, feed, history, models, streams, terms
from tests.helpers import rows_of, sorted_rows

CASES = {
    "keyword_labels": (audience.keyword_labels, audience.KEYWORD_LABEL_SQL),
    "keyword_labels_whole_word": (audience.keyword_labels_whole_word, audience.KEYWORD_LABEL_WHOLE_WORD_SQL),
    "keyword_labels_ignore_case": (audience.keyword_labels_ignore_case, audience.KEYWORD_LABEL_IGNORE_CASE_SQL),
    "positive_comments": (audience.positive_comments, audience.POSITIVE_COMMENTS_SQL),
    "comment_preview": (audience.comment_preview, audience.COMMENT_PREVIEW_SQL),
    "distinct_users": (audience.distinct_users, audience.DISTINCT_USERS_SQL),
    "owner_users": (audience.owner_users, audience.OWNER_USERS_SQL),
    "owner_users_first": (audience.owner_users_first, audience.OWNER_USERS_FIRST_SQL),
    "owner_share": (audience.owner_share, audience.OWNER_SHARE_SQL),
    "owner_segment": (audience.owner_segment, audience.OWNER_SEGMENT_SQL),
    "creator_comment_counts": (audience.creator_comment_counts, audience.CREATOR_COMMENT_COUNTS_SQL),
    "creator_comment_counts_union": (audience.creator_comment_counts_union, audience.CREATOR_COMMENT_COUNTS_UNION_SQL),
    "top_creators_by_union_counts": (audience.top_creators_by_union_counts, audience.TOP_CREATORS_BY_UNION_COUNTS_SQL),
    "creator_owner_audience": (audience.creator_owner_audience, audience.CREATOR_OWNER_AUDIENCE_SQL),
    "top_owner_creators": (audience.top_owner_creators, audience.TOP_OWNER_CREATORS_SQL),
    "video_owner_audience": (audience.video_owner_audience, audience.VIDEO_OWNER_AUDIENCE_SQL),
    "video_owner_growth": (audience.video_owner_growth, audience.VIDEO_OWNER_GROWTH_SQL),
    "monthly_owner_share": (audience.monthly_owner_share, audience.MONTHLY_OWNER_SHARE_SQL),
    "category_owner_audience": (audience.category_owner_audience, audience.CATEGORY_OWNER_AUDIENCE_SQL),
    "creator_audience_profile": (audience.creator_audience_profile, audience.CREATOR_AUDIENCE_PROFILE_SQL),
    "predicted_owner_share": (audience.predicted_owner_share, audience.PREDICTED_OWNER_SHARE_SQL),
    "predicted_creator_owner_audience": (audience.predicted_creator_owner_audience,
                                         audience.PREDICTED_CREATOR_OWNER_AUDIENCE_SQL),
    "comment_tokens": (terms.comment_tokens, terms.comment_tokens_sql()),
    "comment_terms": (terms.comment_terms, terms.comment_terms_sql()),
    "owner_term_counts": (terms.owner_term_counts, terms.owner_term_counts_sql()),
    "owner_term_counts_union": (terms.owner_term_counts_union, terms.owner_term_counts_union_sql()),
    "top_owner_terms": (terms.top_owner_terms, terms.top_owner_terms_sql()),
    "creator_top_terms": (terms.creator_top_terms, terms.creator_top_terms_sql()),
    "owner_term_document_frequency": (terms.owner_term_document_frequency, terms.owner_term_document_frequency_sql()),
    "owner_term_lift": (terms.owner_term_lift, terms.owner_term_lift_sql()),
    "embedding_vocabulary": (terms.embedding_vocabulary, terms.embedding_vocabulary_sql()),
    "comment_feed_current": (feed.comment_feed_current, feed.COMMENT_FEED_CURRENT_SQL),
    "comment_feed_quarantine": (feed.comment_feed_quarantine, feed.COMMENT_FEED_QUARANTINE_SQL),
    "feed_row_counts": (feed.feed_row_counts, feed.FEED_ROW_COUNTS_SQL),
    "commenter_id_map": (feed.commenter_id_map, feed.COMMENTER_ID_MAP_SQL),
    "creator_profile_match": (feed.creator_profile_match, feed.CREATOR_PROFILE_MATCH_SQL),
    "late_arrival_report": (feed.late_arrival_report, feed.LATE_ARRIVAL_REPORT_SQL),
    "feed_delivery_report": (feed.feed_delivery_report, feed.FEED_DELIVERY_REPORT_SQL),
    "creator_comment_changes": (feed.creator_comment_changes, feed.CREATOR_COMMENT_CHANGES_SQL),
    "survey_latest": (feed.survey_latest, feed.SURVEY_LATEST_SQL),
    "survey_owner_labels": (feed.survey_owner_labels, feed.SURVEY_OWNER_LABELS_SQL),
    "keyword_survey_agreement": (feed.keyword_survey_agreement, feed.KEYWORD_SURVEY_AGREEMENT_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "classification_metrics": (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    "threshold_metrics": (evaluation.threshold_metrics, evaluation.THRESHOLD_METRICS_SQL),
    "score_calibration": (evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "pr_curve": (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    "compare_models": (evaluation.compare_models, evaluation.COMPARE_MODELS_SQL),
    "model_agreement": (evaluation.model_agreement, evaluation.MODEL_AGREEMENT_SQL),
    "stratified_split": (evaluation.stratified_split, evaluation.STRATIFIED_SPLIT_SQL),
    "train_test_split": (evaluation.train_test_split, evaluation.TRAIN_TEST_SPLIT_SQL),
    "split_counts": (evaluation.split_counts, evaluation.SPLIT_COUNTS_SQL),
    "comment_embeddings": (models.comment_embeddings, models.COMMENT_EMBEDDINGS_SQL),
    "stream_daily_owner_comments": (streams.stream_daily_owner_comments, streams.STREAM_DAILY_OWNER_COMMENTS_SQL),
    "stream_keyword_label": (streams.stream_keyword_label, audience.KEYWORD_LABEL_SQL),
    "stream_creator_owner_audience": (streams.stream_creator_owner_audience, audience.CREATOR_OWNER_AUDIENCE_SQL),
    "comment_upsert_stream": (streams.comment_upsert_stream, streams.COMMENT_UPSERT_STREAM_SQL),
    "owner_share_by_country": (audience.owner_share_by_country, audience.OWNER_SHARE_BY_COUNTRY_SQL),
    "creator_monthly_owner_audience": (audience.creator_monthly_owner_audience,
                                       audience.CREATOR_MONTHLY_OWNER_AUDIENCE_SQL),
    "survey_owner_share": (feed.survey_owner_share, feed.SURVEY_OWNER_SHARE_SQL),
    "survey_weighted_owner_share": (feed.survey_weighted_owner_share, feed.SURVEY_WEIGHTED_OWNER_SHARE_SQL),
    "creator_owner_retention": (audience.creator_owner_retention, audience.CREATOR_OWNER_RETENTION_SQL),
    "owner_churn_by_month": (audience.owner_churn_by_month, audience.OWNER_CHURN_BY_MONTH_SQL),
    "owner_reactivation_by_month": (audience.owner_reactivation_by_month, audience.OWNER_REACTIVATION_BY_MONTH_SQL),
    "owner_word_pairs": (terms.owner_word_pairs, terms.owner_word_pairs_sql()),
    "rising_owner_terms": (terms.rising_owner_terms, terms.rising_owner_terms_sql()),
    "model_auc_difference": (evaluation.model_auc_difference, evaluation.MODEL_AUC_DIFFERENCE_SQL),
    "owner_segment_changes": (history.owner_segment_changes, history.OWNER_SEGMENT_CHANGES_SQL),
    "creator_audience_history": (history.creator_audience_history, history.CREATOR_AUDIENCE_HISTORY_SQL),
    "creator_owner_acquisition": (audience.creator_owner_acquisition, audience.CREATOR_OWNER_ACQUISITION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, duck, data_dir, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, f"{data_dir}/sf0.01"))
    expected = sorted_rows(duck.sql(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement_on_odd_rows(spark, odd_duck, name):
    root, con = odd_duck
    job, sql = CASES[name]
    assert rows_of(job(spark, root)) == sorted_rows(con.sql(sql).fetchall())
