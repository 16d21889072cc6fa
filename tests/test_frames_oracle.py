"""Frame and enrolment jobs against the same results stated in DuckDB SQL over the sample tables."""

import pytest

from sightline.plans import frames as P
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (P.largest_box, P.LARGEST_BOX_SQL),
    (P.detection_states, P.DETECTION_STATES_SQL),
    (P.first_centred_boxes, P.FIRST_CENTRED_BOXES_SQL),
    (P.user_anchor_box, P.USER_ANCHOR_BOX_SQL),
    (P.anchor_coverage_rate, P.ANCHOR_COVERAGE_RATE_SQL),
    (P.training_frame_split, P.TRAINING_FRAME_SPLIT_SQL),
    (P.enrol_confidence_frames, P.ENROL_CONFIDENCE_FRAMES_SQL),
    (P.count_blocks, P.COUNT_BLOCKS_SQL),
    (P.summarize_frames, P.SUMMARIZE_FRAMES_SQL),
    (P.calibration_counts, P.CALIBRATION_COUNTS_SQL),
    (P.frames_to_messages, P.FRAMES_TO_MESSAGES_SQL),
    (P.frame_enrolment_baseline, P.FRAME_ENROLMENT_BASELINE_SQL),
    (P.attention_from_frames, P.ATTENTION_FROM_FRAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, job, sql, scale):
    root = data_root(scale)
    n = assert_same(job(spark, root), duck(root), sql)
    if scale == "sf0.01":
        assert n > 0
