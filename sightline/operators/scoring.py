"""Attention scoring: compare every telemetry interval with its user's baseline.

Six signals are checked: match distance, box distance from centre, box area,
face ratio and eye ratio (each a two-sided z-test against the user's mean
and deviation), and whether the box still covers the user's usual box. Four
or more unusual signals mark the interval inattentive (result 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.scoring import attention_vote, encode_verdict, overlap_flag, zscore_flag

FLAG_COLUMNS = ["confidence_flag", "overlap_flag", "dist_flag", "area_flag", "face_ratio_flag", "eye_ratio_flag"]
_Z_SIGNALS = ["confidence", "dist", "area", "face_ratio", "eye_ratio"]


def attach_baseline(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Inner join of features (batch or stream) with the static baseline on token.

    Records of users without a baseline are dropped. The planner broadcasts the
    baseline when its size on disk is under the broadcast threshold and uses a
    shuffle join otherwise. Adaptive execution then splits a hot user's rows, but only
    if ``baseline`` was read from storage and is not an aggregation in the same query.
    """
    b = baseline.select("token", *[c for c in baseline.columns if c.endswith(("_mean", "_std"))])
    return features.join(b, "token")


def deviation_flags() -> list[Column]:
    """The six 0/1 deviation flags, for rows that carry both their measures and a baseline's ``_mean`` and ``_std`` columns."""
    c = F.col
    flags = {f"{s}_flag": zscore_flag(c(s), c(f"{s}_mean"), c(f"{s}_std")) for s in _Z_SIGNALS}
    flags["overlap_flag"] = overlap_flag(c("x"), c("y"), c("wh"), c("x_mean"), c("y_mean"), c("wh_mean"))
    return [flags[f].alias(f) for f in FLAG_COLUMNS]


def attention_flags(features: DataFrame, baseline: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The six 0/1 deviation flags per record of an enrolled user."""
    keep = keep if keep is not None else features.columns
    return attach_baseline(features, baseline).select(*keep, *deviation_flags())


def attention_result(flagged: DataFrame) -> DataFrame:
    """Add ``result``: 0 when four or more flags are set, 1 otherwise, NULL with an unknown flag."""
    return flagged.withColumn("result", attention_vote([F.col(f) for f in FLAG_COLUMNS]))


def score_attention(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Verdict per record of an enrolled user: token, time, ts and result (1 attentive, 0 not)."""
    flagged = attention_flags(features, baseline, keep=["token", "time", "ts"])
    return attention_result(flagged).select("token", "time", "ts", "result")


def attention_share(verdicts: DataFrame) -> DataFrame:
    """Daily report per user: intervals, attentive, inattentive and unknown counts, attentive share."""
    r = F.col("result")
    daily = verdicts.groupBy("token", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(r == 1).alias("n_attentive"),
        F.count_if(r == 0).alias("n_inattentive"),
        F.count_if(r.isNull()).alias("n_unknown"),
    )
    decided = F.col("n_attentive") + F.col("n_inattentive")
    return daily.withColumn("attentive_share", F.when(decided > 0, F.col("n_attentive") / decided))


def encode_verdicts(verdicts: DataFrame) -> DataFrame:
    """Verdict messages: key is the token, value the JSON ``{token, time, result}``."""
    key, value = encode_verdict(F.col("token"), F.col("time"), F.col("result"))
    return verdicts.select(key.alias("key"), value.alias("value"))


def inattentive_runs(verdicts: DataFrame, most_gap: int = 60) -> DataFrame:
    """``(token, started_at, ended_at, n_intervals)``: the longest runs of neighbouring inattentive intervals per user.

    Intervals of a run follow each other by at most ``most_gap`` seconds. Repeated intervals (equal ``token`` and ``ts``) count
    once, as attentive if any of them is. Runs are found day by day, so a user's history is never sorted as a whole; only
    the runs at both ends of each day are then joined over midnight.
    """
    c, gap = F.col, F.expr(f"INTERVAL {int(most_gap)} SECONDS")
    day = Window.partitionBy("token", "_day").orderBy("ts")
    rows = (verdicts.groupBy("token", "ts").agg(F.max("result").alias("result")).withColumn("_day", F.date_trunc("day", "ts"))
            .withColumns({"_before": F.lag("ts").over(day), "_after": F.lead("ts").over(day), "_result": F.lag("result").over(day)}))
    goes_on = F.coalesce((c("_result") == 0) & (c("ts") <= c("_before") + gap), F.lit(False))
    runs = (rows.where("result = 0").withColumn("_run", F.sum(F.when(goes_on, 0).otherwise(1)).over(day))
            .groupBy("token", "_day", "_run").agg(
                F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("n_intervals"),
                F.bool_or(c("_before").isNull()).alias("_opens"), F.bool_or(c("_after").isNull()).alias("_closes")))
    in_order = Window.partitionBy("token").orderBy("started_at")
    edges = runs.where("_opens or _closes")
    joined = F.coalesce(c("_opens") & F.lag("_closes").over(in_order) & (c("started_at") <= F.lag("ended_at").over(in_order) + gap), F.lit(False))
    edges = (edges.withColumn("_joined", joined).withColumn("_run", F.sum(F.when(c("_joined"), 0).otherwise(1)).over(in_order))
             .groupBy("token", "_run").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                           F.sum("n_intervals").alias("n_intervals")))
    columns = ["token", "started_at", "ended_at", "n_intervals"]
    return runs.where("not (_opens or _closes)").select(*columns).unionByName(edges.select(*columns))


def compare_with_control(intervals: DataFrame, group: str, is_control: Column) -> DataFrame:
    """Try the attention rule on labelled intervals: per ``group``, how many are judged attentive and how often each signal deviates.

    ``intervals`` has the measures of ``scoring_measures``. The intervals of the control make the one baseline for all; without any
    there is nothing to compare with, and no row.
    """
    measures = [*_Z_SIGNALS, "x", "y", "wh"]
    baseline = intervals.where(is_control).agg(F.count("*").alias("n"), *(f(m).alias(f"{m}_{name}") for m in measures for f, name in (
        (F.avg, "mean"), (F.stddev_samp, "std")))).first()
    known = {f"{m}_{name}": F.lit(baseline[f"{m}_{name}"]).cast("double") for m in measures for name in ("mean", "std")}
    flagged = attention_result(intervals.where(F.lit(baseline["n"] > 0)).withColumns(known).select(group, *deviation_flags()))
    n = F.count(F.lit(1))
    return flagged.groupBy(group).agg(
        n.alias("n_intervals"), F.count_if(F.col("result") == 1).alias("n_attentive"),
        (F.count_if(F.col("result") == 1) / n).alias("attentive_share"),
        *((F.count_if(F.col(flag) == 1) / n).alias(flag.replace("_flag", "_share")) for flag in FLAG_COLUMNS))
