"""Physical plans of the main jobs: native expressions only, no Cartesian products, pushed-down scans."""

import pytest

from sightline.operators import baseline as bl
from sightline.operators import predictions as pr
from sightline.plans import attention as A
from sightline.plans import frames as FP
from sightline.plans import search as S
from sightline.sources.tables import read_table
from tests.conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda spark, root: bl.build_baseline(read_table(spark, root, "enrol_samples")),
    lambda spark, root: A.attentive_intervals(spark, root),
    lambda spark, root: S.test_v1(read_table(spark, root, "search_queries")),
    lambda spark, root: S.train_v2(S.clean_log(spark, root)),
    lambda spark, root: pr.recommend_top5(pr.align_predictions(pr.read_predictions(
        read_table(spark, root, "prediction_files")))),
], ids=["baseline", "attentive_intervals", "test_v1", "train_v2", "recommend_top5"])
def test_plans_stay_native(spark, build):
    text = plan_text(build(spark, data_root("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in text


def test_top_k_per_user_limits_before_shuffle(spark):
    df = FP.first_centred_boxes(spark, data_root("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_scan_prunes_columns(spark):
    df = A.telemetry_features(spark, data_root("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<key:binary,value:binary,partition:int,offset:bigint>" in text \
        or "struct<key:binary,value:binary,partition:int,offset:bigint>" in text


@pytest.mark.parametrize("job", [A.attentive_intervals, A.attention_share_per_user, FP.anchor_coverage_rate,
                                 FP.training_frame_split, FP.enrol_confidence_frames])
def test_hot_user_is_split(spark, job, tmp_path):
    """With broadcasts off and low limits, the join with the per-user table is split at run time."""
    for table in ("cam_messages", "enrol_samples", "face_frames", "face_boxes"):  # several files, as a large table has
        read_table(spark, data_root("sf0.01"), table).repartition(8).write.parquet(str(tmp_path / f"{table}.parquet"))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB", "spark.sql.files.openCostInBytes": "128MB",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB"}
    before = {name: spark.conf.get(name, None) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        df = job(spark, str(tmp_path))
        df.collect()
        assert "skew=true" in plan_text(df)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
