"""Marts and the reports on them compared with reference SQL run by DuckDB."""

import pytest

from helpers import assert_same_rows, data_dir, duckdb_rows
from surveyforge.queries import marts as q
from surveyforge.queries import survey as qs

CASES = [
    (q.fact_experience, q.FACT_EXPERIENCE_SQL, False),
    (q.dim_respondents, q.DIM_RESPONDENTS_SQL, False),
    (q.category_means_long, q.CATEGORY_MEANS_LONG_SQL, False),
    (q.answer_flags, q.ANSWER_FLAGS_SQL, False),
    (q.ordered_answers, q.ORDERED_ANSWERS_SQL, True),
    (q.title_category_scores, q.TITLE_CATEGORY_SCORES_SQL, False),
    (q.top_titles_by_category, q.TOP_TITLES_BY_CATEGORY_SQL, False),
    (q.segment_enjoyment, q.SEGMENT_ENJOYMENT_SQL, False),
    (q.age_group_scores, q.AGE_GROUP_SCORES_SQL, False),
    (q.flag_rates_per_title, q.FLAG_RATES_PER_TITLE_SQL, False),
    (q.weekly_enjoyment_trend, q.WEEKLY_ENJOYMENT_TREND_SQL, False),
    (q.labelled_validation_report, q.LABELLED_VALIDATION_REPORT_SQL, False),
    (q.mapping_coverage, q.MAPPING_COVERAGE_SQL, False),
    (qs.apply_question_mapping, q.APPLY_QUESTION_MAPPING_SQL, False),
    (qs.description_collisions, q.DESCRIPTION_COLLISIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql, ordered):
    tables = data_dir(folder)
    cols, rows = duckdb_rows(tables, sql)
    assert_same_rows(query(spark, tables), cols, rows, ordered=ordered)
