import pytest

from tabforge.operators import models as mdl
from tabforge.plans import grants as gr
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_grant_queries_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(gr.grant_answers_long(spark, base), base, gr.GRANT_ANSWERS_LONG_SQL)
    assert_same(gr.grant_train_score_split(spark, base), base, gr.GRANT_TRAIN_SCORE_SPLIT_SQL)


def test_question_weights_default_and_levels(spark, sf001):
    w = gr.question_weights(gr.read_table(spark, sf001, "priorities"))
    assert len(w) == 84 and set(w.values()) <= {0.0, 1.0, 2.0, 3.0}
    assert w["q84"] == 1.0


def test_forest_input_is_dealt_to_many_tasks(spark):
    rows = mdl.sized_for_fit(spark.range(90_000))
    assert rows.rdd.getNumPartitions() == 5 and rows.count() == 90_000
    rows.unpersist()
