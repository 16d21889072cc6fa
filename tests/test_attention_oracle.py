"""Attention jobs against the same results stated in DuckDB SQL over the sample tables."""

import pytest

from sightline.plans import attention as A
from tests.oracle import assert_same, duck

CASES = [
    (A.parse_telemetry, A.TELEMETRY_RECORDS_SQL),
    (A.telemetry_rejects, A.TELEMETRY_REJECTS_SQL),
    (A.telemetry_features, A.TELEMETRY_FEATURES_SQL),
    (A.telemetry_profile, A.TELEMETRY_PROFILE_SQL),
    (A.enrol_counts, A.ENROL_COUNTS_SQL),
    (A.enrol_confidences, A.ENROL_CONFIDENCES_SQL),
    (A.enrol_boxes, A.ENROL_BOXES_SQL),
    (A.enrol_wide_summary, A.ENROL_WIDE_SUMMARY_SQL),
    (A.enrolment_norms, A.ENROLMENT_NORMS_SQL),
    (A.build_user_baseline, A.BASELINE_SQL),
    (A.attention_flags, A.ATTENTION_FLAGS_SQL),
    (A.attentive_intervals, A.ATTENTIVE_INTERVALS_SQL),
    (A.attention_share_per_user, A.ATTENTION_SHARE_SQL),
    (A.attention_lapses, A.ATTENTION_LAPSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, job, sql, scale):
    from tests.conftest import data_root
    root = data_root(scale) if scale != "odd" else data_root("odd")
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0
