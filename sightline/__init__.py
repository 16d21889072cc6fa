"""sightline: attention monitoring and hotel search prediction as Spark jobs.

Two workloads share one library of DataFrame transformations:

* attention monitoring: per-frame face detections are summarised into
  telemetry intervals, each user's enrolment samples become a statistical
  baseline, and every interval is scored against that baseline in batch or
  in Structured Streaming;
* hotel search prediction: a raw search log is cleaned into four training
  variants and two test tables, multiclass models are fitted with MLlib and
  their predictions are merged into five recommendations per search.

Subpackages: ``sources`` (readers and sinks), ``functions`` (column
expressions), ``operators`` (DataFrame -> DataFrame transformations),
``streaming`` (streaming queries and stateful operators) and ``plans``
(end-to-end jobs taking a session and a data folder).
"""

__version__ = "0.1.0"
