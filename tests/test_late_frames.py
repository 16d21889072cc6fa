"""Frames that arrive in any order, late or twice, end in the summaries of the batch job."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from sightline.operators import frames as fr
from sightline.plans import frames as FP
from sightline.sources.tables import read_table, read_table_stream
from sightline.streaming.runner import run_stream
from sightline.streaming.summaries import latest_lines, summary_writer
from tests.conftest import data_root


def test_late_frames_correct_their_summaries(spark):
    root, folder = data_root("sf0.001"), tempfile.mkdtemp(prefix="late-frames-")
    live, out = os.path.join(folder, "face_frames.parquet"), os.path.join(folder, "summaries")
    os.makedirs(live)
    rows = pq.read_table(os.path.join(root, "face_frames.parquet")).sort_by("ts")
    late = rows.take(pa.array(range(0, rows.num_rows, 97)))  # from all hours, and again in their own place
    half = rows.num_rows // 2
    parts = [rows.slice(half // 2, half - half // 2), rows.slice(0, half // 2), pa.concat_tables([rows.slice(half), late]), late]
    boxes = read_table(spark, root, "face_boxes")
    for k, part in enumerate(parts):
        pq.write_table(part, os.path.join(live, f"part-{k}.parquet"))
        run_stream(summary_writer(read_table_stream(spark, folder, "face_frames", 1), boxes, out, "10 seconds"), os.path.join(out, "checkpoint"))
    batch = {(r.token, r.window_start): r.line for r in fr.summary_lines(FP.summarize_frames(spark, root)).collect()}
    found = {(r.token, r.window_start): r.line for r in latest_lines(spark, out).collect()}
    newest = rows["ts"].to_pylist()[-1].replace(tzinfo=None)
    closed = {k: line for k, line in batch.items() if (newest - k[1]).total_seconds() >= 15}
    assert found == closed and len(found) > 30
    assert spark.read.parquet(os.path.join(out, "out")).count() > len(found)  # some were sent again
