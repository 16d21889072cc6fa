"""Start, run and stop streaming queries; every query keeps its progress in a checkpoint folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


LOG = logging.getLogger(__name__)


def late_rows(query: StreamingQuery) -> int:
    """Rows that came after their watermark and were left out, over the micro-batches whose progress Spark still keeps."""
    return sum(operator.numRowsDroppedByWatermark for p in query.recentProgress for operator in p.stateOperators)


def run_stream(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
               timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and wait for it.

    With the default ``availableNow`` trigger the query processes everything
    available and stops; a later run resumes from the checkpoint. With another
    trigger it runs until ``timeout_s`` (or forever), and is stopped on exit.
    Errors of the query propagate. Rows dropped for being late are reported as a warning.
    """
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if late := late_rows(query):
        LOG.warning("%s rows came later than the watermark allows and were left out (%s)", late, checkpoint)
    return query


def preview_stream(df: DataFrame, mode: str = "update", name: str | None = None, sink: str = "console"
                   ) -> DataStreamWriter:
    """A writer that shows a stream as it changes (console), or keeps it queryable in memory (tests)."""
    writer = df.writeStream.outputMode(mode).format(sink)
    if name:
        writer = writer.queryName(name)
    return writer
