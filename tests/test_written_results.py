"""What jobs leave on disk, and what a second run adds."""

from sightline.operators.predictions import write_submissions
from sightline.plans import streams
from sightline.session import run_folder
from sightline.sources.sinks import write_once
from tests.conftest import data_root


def test_submissions_keep_the_leading_space(spark):
    folder = run_folder(spark, "test-submissions")
    table = spark.createDataFrame([("tree", 7, " 1 2 3 91 41")], "family string, id long, hotel_cluster string")
    write_submissions(table, folder)
    assert "7, 1 2 3 91 41" in [row.value for row in spark.read.text(folder).collect()]


def test_scoring_resumes_where_it_stopped(spark):
    state = run_folder(spark, "test-scoring")
    first = streams.score_attention_stream(spark, data_root("sf0.001"), state=state).count()
    assert first > 0
    assert streams.score_attention_stream(spark, data_root("sf0.001"), state=state).count() == first


def test_partitioned_results_have_one_file_for_a_small_value(spark, tmp_path):
    write_once(spark.range(0, 400, 1, 8).selectExpr("id", "id % 3 AS part"), str(tmp_path / "out"), "part")
    assert [len(list(folder.glob("*.parquet"))) for folder in sorted((tmp_path / "out").glob("part=*"))] == [1, 1, 1]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 400
