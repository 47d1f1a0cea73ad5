"""Plan checks: jobs stay in built-in expressions and the split never
gathers a stratum into one partition."""

import pytest

from flickfit.operators.enrich import enrich, with_release_year
from flickfit.operators.split import stratified_holdout, valid_ratings
from flickfit.plans import exploration, models, quality
from flickfit.sources.tables import read_catalog, read_ratings
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    models.predict_full, models.score_request_predictions, models.sweep_full,
    exploration.genre_rating_stats, exploration.rating_trend_smooth, quality.rating_quality_report,
])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_split_rows_are_not_gathered(spark):
    folder = data_dir("sf0.001")
    rows = enrich(valid_ratings(read_ratings(spark, folder)).select("userId", "movieId", "rating", "timestamp"),
                  with_release_year(read_catalog(spark, folder)), attributes=("title", "genres", "year"))
    plan = _plan(stratified_holdout(rows))
    assert "SinglePartition" not in plan
