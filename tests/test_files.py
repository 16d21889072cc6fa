"""Text files that jobs write, hand out and read back."""

import pytest
from pyspark.errors import AnalysisException

from sightline.operators import baseline, cleaning, recalibration
from sightline.plans import frames as FP
from sightline.session import run_folder
from sightline.sources import sinks, text
from sightline.streaming.runner import preview_stream


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_refuses_an_existing_folder(spark):
    path = f"{run_folder(spark, 'test-csv')}/table"
    table = spark.createDataFrame([("007", "a, b"), (None, 'say "x"')], "_c0 string, _c1 string")
    sinks.write_csv(table, path)
    assert same_rows(text.read_raw_csv(spark, path), table) and same_rows(text.read_raw_csv(spark, path, 2), table)
    with pytest.raises(AnalysisException, match="exists"):
        sinks.write_csv(table, path)


def test_sample_files_give_the_same_baseline(spark, root):
    path = f"{run_folder(spark, 'test-samples')}/files"
    FP.write_enrolment_files(spark, root, path)
    lines = text.read_lines(spark, path, ("token", "sample_file")).withColumnRenamed("value", "line")
    derived = FP.enrol_users(spark, root).select("token", "sample_file", "line")
    assert lines.count() > 0 and same_rows(lines.select(derived.columns), derived)
    listed = FP.export_enrolments(spark, root).collect()
    assert sum(r.lines for r in listed) == lines.count() and len({(r.token, r.sample_file) for r in listed}) == len(listed)
    assert all(r.usable_lines == (0 if r.sample_file in ("train_frames.txt", "anchor.txt") else r.lines) for r in listed)


def test_sample_logs_keep_leading_zeros(spark):
    path = f"{run_folder(spark, 'test-logs')}/logs"
    samples = spark.createDataFrame([("0012", 50, 49, 47), ("12", 50, 0, 0)], "token string, img int, face int, eye int")
    sinks.write_sample_logs(samples, path, ["img", "face", "eye"])
    assert {tuple(r) for r in text.read_lines(spark, path, ("token",)).collect()} == {("50, 49, 47", "0012"), ("50, 0, 0", "12")}


def test_an_upload_without_keys_needs_one_token(spark):
    lines = spark.createDataFrame([("1, 2, 3",), ("4, 5, 6",)], "line string")
    tokens = spark.createDataFrame([("0012",), ("13",)], "value string")
    assert {tuple(r) for r in baseline.attach_token(lines, tokens.limit(1)).collect()} == {("1, 2, 3", "0012"), ("4, 5, 6", "0012")}
    for wrong in (tokens, tokens.limit(0)):
        with pytest.raises(Exception, match="exactly one token"):
            baseline.attach_token(lines, wrong).collect()


def test_batches_keep_repeats_and_go_by_name(spark):
    a, b = spark.createDataFrame([(1, "x")], "n int, s string"), spark.createDataFrame([("x", 1)], "s string, n int")
    assert [tuple(r) for r in cleaning.concat_batches([a, b, a]).collect()] == [(1, "x")] * 3


def test_preview_shows_a_stream(spark):
    folder = f"{run_folder(spark, 'test-preview')}/rows"
    spark.range(5).write.parquet(folder)
    query = preview_stream(spark.readStream.schema("id long").parquet(folder), "append", "previewed", "memory").trigger(availableNow=True).start()
    assert query.awaitTermination(60) and spark.table("previewed").count() == 5


def test_refreshed_baselines_replace_only_recalibrated_users(spark):
    def samples(token, version, shift):
        kinds = {"count.txt": "50, {0}, {0}", "confidence.txt": "{0}.5", "rectangle_coord.txt": "{0}, 90, 120, 120"}
        return [(token, version, kind, k, line.format(30 + shift + k)) for kind, line in kinds.items() for k in range(3)]

    schema = "token string, version int, sample_file string, line_no int, line string"
    saved = baseline.build_baseline(spark.createDataFrame(samples("01", 1, 0) + samples("b", 1, 5), schema))
    fresh = spark.createDataFrame(samples("01", 2, 9) + samples("01", 3, 12), schema)
    found = recalibration.refresh_baselines(saved, fresh)
    newest = baseline.build_baseline(fresh.where("version = 3"))
    assert {r.token: r.refreshed for r in found.collect()} == {"01": True, "b": False}
    assert same_rows(found.drop("refreshed"), newest.unionByName(saved.where("token = 'b'")))
