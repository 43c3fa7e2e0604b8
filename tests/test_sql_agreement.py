"""Compare every query that can be expressed in SQL against its DuckDB reference."""

import pytest

from quillcast.plans import (
    count_models,
    count_models_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    text,
    text_sql,
    vocabulary,
    vocabulary_sql,
    weather,
    weather_sql,
)
from quillcast.streaming import questions as question_streams
from quillcast.streaming import questions_sql as question_streams_sql
from quillcast.streaming import weather as weather_streams
from quillcast.streaming import weather_sql as weather_streams_sql
from tests import odd_tables
from tests.support import assert_matches_sql

QUERIES = {
    weather.join_labels_features: weather_sql.COUNTS_WITH_WEATHER,
    weather.weekly_join_audit: weather_sql.JOIN_AUDIT,
    weather.weekly_design_matrix: weather_sql.DESIGN_MATRIX,
    weather.impute_test_from_train: weather_sql.TEST_WEATHER_IMPUTED_FROM_TRAINING,
    weather.describe_measures: weather_sql.MEASURE_SUMMARIES,
    weather.describe_vegetation_by_city: weather_sql.VEGETATION_SUMMARIES,
    count_models.feature_correlations: count_models_sql.CANDIDATE_CORRELATIONS,
    deliveries.read_question_files: deliveries_sql.DELIVERED_QUESTIONS,
    deliveries.read_feature_files: deliveries_sql.DELIVERED_WEATHER,
    deliveries.merge_label_files: deliveries_sql.MERGED_LABELS,
    deliveries.export_questions_csv: deliveries_sql.EXPORTED_QUESTIONS,
    text.question_sentences: text_sql.SENTENCES,
    text.question_tokens: text_sql.TOKENS,
    text.padded_token_ids: text_sql.SENTENCE_IDS,
    text.regroup_sentences: text_sql.QUESTION_IDS,
    text.remove_stop_words: text_sql.TOKENS_WITHOUT_STOP_WORDS,
    text.sequence_length_profile: text_sql.LENGTH_PROFILE,
    vocabulary.vocabulary_index: vocabulary_sql.VOCABULARY,
    vocabulary.build_embedding_table: vocabulary_sql.EMBEDDING_TABLE,
    vocabulary.corpus_embedding_subset: vocabulary_sql.USED_VECTORS,
    vocabulary.correct_spelling: vocabulary_sql.CORRECTED_SENTENCES,
    vocabulary.vocabulary_coverage: vocabulary_sql.COVERAGE,
    vocabulary.top_unknown_tokens: vocabulary_sql.MOST_USED_UNKNOWN_TOKENS,
    features.embed_sentences: features_sql.SENTENCE_SLOTS,
    features.max_pooled_word_vectors: features_sql.MAX_POOLED_VECTORS,
    evaluation.training_metrics_log: evaluation_sql.METRIC_HISTORY,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.run_roc_auc: evaluation_sql.ROC_AUCS,
    evaluation.best_validation_step: evaluation_sql.BEST_STEPS,
    evaluation.tune_logit_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.validation_curves: evaluation_sql.FINAL_CURVES,
    evaluation.validation_predictions: evaluation_sql.VALIDATION_PREDICTIONS,
    evaluation.misclassified_questions: evaluation_sql.MISCLASSIFIED_QUESTIONS,
    evaluation.errors_by_text_shape: evaluation_sql.QUALITY_BY_TEXT_SHAPE,
    weather_streams.stream_label_feature_join: weather_streams_sql.MATCHED_PAIRS,
    weather_streams.stream_feature_means: weather_streams_sql.CITY_MEANS,
    question_streams.stream_training_metrics: question_streams_sql.HOURLY_METRICS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {
        name: rows if name == "model_weights" else []
        for name, rows in odd_tables.build_tables().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@parametrize_queries
def test_matches_sql_on_typical_and_edge_case_tables(result_of, data_dir, query):
    assert_matches_sql(result_of(query, data_dir), data_dir, QUERIES[query])


@parametrize_queries
def test_matches_sql_on_large_table_code_paths(result_of, odd_dir, query):
    assert_matches_sql(result_of(query, odd_dir, huge=True), odd_dir, QUERIES[query])


@parametrize_queries
def test_matches_sql_on_empty_tables(result_of, empty_dir, query):
    assert_matches_sql(result_of(query, empty_dir), empty_dir, QUERIES[query])
