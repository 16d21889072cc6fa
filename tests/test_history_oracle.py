"""Prediction, scenario, drift and template jobs against the same results stated in DuckDB SQL."""

import pytest

from sightline.plans import drift as D
from sightline.plans import predictions as PR
from sightline.plans import scenarios as SC
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (PR.read_predictions, PR.READ_PREDICTIONS_SQL),
    (PR.align_predictions, PR.ALIGN_PREDICTIONS_SQL),
    (SC.read_labelled_logs, SC.LABELLED_LOGS_SQL),
    (SC.scenario_ratios, SC.SCENARIO_RATIOS_SQL),
    (SC.scenario_series, SC.SCENARIO_SERIES_SQL),
    (SC.scenario_comparison, SC.SCENARIO_COMPARISON_SQL),
    (SC.check_attention_rule, SC.CHECK_ATTENTION_RULE_SQL),
    (D.running_confidence, D.RUNNING_CONFIDENCE_SQL),
    (D.detect_model_drift, D.DETECT_MODEL_DRIFT_SQL),
    (D.repack_telemetry, D.REPACK_TELEMETRY_SQL),
    (D.nearest_template, D.NEAREST_TEMPLATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, job, sql, scale):
    root = data_root(scale)
    n = assert_same(job(spark, root), duck(root), sql, digits=8)
    assert n > 0
