"""Survey loads and reports compared with reference SQL run by DuckDB on the same tables."""

import pytest

from helpers import assert_same_rows, data_dir, duckdb_rows
from surveyforge.plans.survey_load import LOAD_SURVEY_SQL
from surveyforge.queries import survey as q

CASES = [
    (q.load_survey, LOAD_SURVEY_SQL),
    (q.survey_upload_gate, q.SURVEY_UPLOAD_GATE_SQL),
    (q.survey_long_staging, q.SURVEY_LONG_STAGING_SQL),
    (q.merge_content, q.MERGE_CONTENT_SQL),
    (q.merge_surveys, q.MERGE_SURVEYS_SQL),
    (q.merge_questions, q.MERGE_QUESTIONS_SQL),
    (q.merge_experiences, q.MERGE_EXPERIENCES_SQL),
    (q.unseen_experiences, q.UNSEEN_EXPERIENCES_SQL),
    (q.ignored_corrections, q.IGNORED_CORRECTIONS_SQL),
    (q.late_response_lag, q.LATE_RESPONSE_LAG_SQL),
    (q.unparseable_response_times, q.UNPARSEABLE_RESPONSE_TIMES_SQL),
    (q.export_duplicate_lines, q.EXPORT_DUPLICATE_LINES_SQL),
    (q.null_token_answers, q.NULL_TOKEN_ANSWERS_SQL),
    (q.answers_per_experience, q.ANSWERS_PER_EXPERIENCE_SQL),
    (q.multi_title_respondents, q.MULTI_TITLE_RESPONDENTS_SQL),
    (q.survey_response_counts, q.SURVEY_RESPONSE_COUNTS_SQL),
    (q.question_answer_distribution, q.QUESTION_ANSWER_DISTRIBUTION_SQL),
    (q.question_completion_rate, q.QUESTION_COMPLETION_RATE_SQL),
    (q.answer_likert_scores, q.ANSWER_LIKERT_SCORES_SQL),
    (q.survey_answer_conformance, q.SURVEY_ANSWER_CONFORMANCE_SQL),
    (q.mapping_upload_check, q.MAPPING_UPLOAD_CHECK_SQL),
    (q.question_categories, q.QUESTION_CATEGORIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    tables = data_dir(folder)
    cols, rows = duckdb_rows(tables, sql)
    assert_same_rows(query(spark, tables), cols, rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_audit_is_clean(spark, folder):
    rows = q.warehouse_key_audit(spark, data_dir(folder)).collect()
    assert len(rows) == 9
    assert all(r.violations == 0 for r in rows), rows
