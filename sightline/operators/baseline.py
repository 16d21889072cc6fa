"""Enrolment samples and the per-user baseline the attention scorer compares against.

Users upload three sample files, stored one text line per row:
``count.txt`` (frames, faces, eyes), ``confidence.txt`` (one match distance)
and ``rectangle_coord.txt`` (x, y, w, h of a face box). The baseline holds,
per user, the mean and sample standard deviation of eight measures derived
from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.geometry import box_area, center_distance
from sightline.functions.text import numeric_fields, strip_ws
from sightline.operators.profiling import pick_statistics

COUNT_FILE = "count.txt"
CONFIDENCE_FILE = "confidence.txt"
BOX_FILE = "rectangle_coord.txt"

# Field names of each sample file layout, in field order.
SAMPLE_LAYOUTS = {
    COUNT_FILE: ["frames", "faces", "eyes"],
    CONFIDENCE_FILE: ["confidence"],
    BOX_FILE: ["x", "y", "w", "h"],
}

# Measures of the baseline, in column order.
BASELINE_MEASURES = ["face_ratio", "eye_ratio", "confidence", "x", "y", "wh", "dist", "area"]
BASELINE_COLUMNS = ["token"] + [f"{m}_{s}" for m in BASELINE_MEASURES for s in ("mean", "std")]

# Measures of the wide enrolment summary, in column order.
SUMMARY_MEASURES = ["confidence", "x", "y", "w", "h", "face_ratio", "eye_ratio"]


def unique_sample_lines(samples: DataFrame) -> DataFrame:
    """Drop repeated uploads: a (token, file, line number, line) counts once."""
    return samples.dropDuplicates(["token", "sample_file", "line_no", "line"])


def parse_sample_file(samples: DataFrame, sample_file: str) -> DataFrame:
    """Usable lines of one sample file, one double column per field.

    A line is usable when it splits at commas into exactly the file's number
    of fields and each field, stripped, is a finite number.
    """
    names = SAMPLE_LAYOUTS[sample_file]
    values = numeric_fields(F.col("line"), len(names))
    parsed = (
        unique_sample_lines(samples.where(F.col("sample_file") == sample_file))
        .select("token", "line_no", values.alias("_v"))
        .where(F.col("_v").isNotNull())
    )
    return parsed.select("token", "line_no", *[F.col("_v")[i].alias(n) for i, n in enumerate(names)])


def enrol_counts(samples: DataFrame) -> DataFrame:
    """Frame, face and eye counts of every user's count samples."""
    return parse_sample_file(samples, COUNT_FILE)


def enrol_confidences(samples: DataFrame) -> DataFrame:
    """Match distances of every user's confidence samples."""
    return parse_sample_file(samples, CONFIDENCE_FILE)


def enrol_boxes(samples: DataFrame) -> DataFrame:
    """Face boxes of every user's box samples, with centre distance and area."""
    boxes = parse_sample_file(samples, BOX_FILE)
    return boxes.withColumns({
        "dist": center_distance(F.col("x"), F.col("y"), F.col("w"), F.col("h")),
        "area": box_area(F.col("w"), F.col("h")),
    })


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def ratio_baseline(counts: DataFrame) -> DataFrame:
    """Per token, mean and std of face/frames and eyes/frames (a mean of ratios; NULL without frames)."""
    r = counts.select("token", _ratio(F.col("faces"), F.col("frames")).alias("face_ratio"),
                      _ratio(F.col("eyes"), F.col("frames")).alias("eye_ratio"))
    return r.groupBy("token").agg(*_mean_std(["face_ratio", "eye_ratio"]))


def confidence_baseline(confidences: DataFrame) -> DataFrame:
    """Per token, mean and std of the confidence samples."""
    return confidences.groupBy("token").agg(*_mean_std(["confidence"]))


def geometry_baseline(boxes: DataFrame) -> DataFrame:
    """Per token, mean and std of box x, y, width (``wh``), centre distance and area."""
    g = boxes.select("token", "x", "y", F.col("w").alias("wh"), "dist", "area")
    return g.groupBy("token").agg(*_mean_std(["x", "y", "wh", "dist", "area"]))


def merge_baselines(ratios: DataFrame, confidence: DataFrame, geometry: DataFrame) -> DataFrame:
    """Inner join of the three partial baselines on token: a user missing from one is absent."""
    return ratios.join(confidence, "token").join(geometry, "token").select(*BASELINE_COLUMNS)


def _mean_std(measures: list[str]) -> list[Column]:
    out = []
    for m in measures:
        out.append(F.avg(m).alias(f"{m}_mean"))
        out.append(F.stddev_samp(m).alias(f"{m}_std"))
    return out


def sample_measures(samples: DataFrame) -> DataFrame:
    """All usable sample lines of all three files in one table, one column per measure.

    Measures of other files are NULL on a row, so one aggregation over this
    table yields every statistic of every file in a single pass.
    """
    lines = measured_lines(unique_sample_lines(samples.where(F.col("sample_file").isin(list(SAMPLE_LAYOUTS)))))
    return lines.where("usable").drop("line", "usable")


def measured_lines(samples: DataFrame) -> DataFrame:
    """Every sample line with its measures, and whether it is ``usable``; one that is not has none."""
    file = F.col("sample_file")
    values = (
        F.when(file == COUNT_FILE, numeric_fields(F.col("line"), 3))
        .when(file == CONFIDENCE_FILE, numeric_fields(F.col("line"), 1))
        .when(file == BOX_FILE, numeric_fields(F.col("line"), 4))
    )
    lines = samples.select("token", "sample_file", "line", values.alias("v"))
    v = F.col("v")
    is_count, is_conf, is_box = (file == COUNT_FILE), (file == CONFIDENCE_FILE), (file == BOX_FILE)
    x, y, w, h = v[0], v[1], v[2], v[3]
    return lines.select(
        "token", "sample_file", "line", v.isNotNull().alias("usable"),
        F.when(is_count, _ratio(v[1], v[0])).alias("face_ratio"),
        F.when(is_count, _ratio(v[2], v[0])).alias("eye_ratio"),
        F.when(is_conf, v[0]).alias("confidence"),
        F.when(is_box, x).alias("x"),
        F.when(is_box, y).alias("y"),
        F.when(is_box, w).alias("w"),
        F.when(is_box, h).alias("h"),
        F.when(is_box, center_distance(x, y, w, h)).alias("dist"),
        F.when(is_box, box_area(w, h)).alias("area"),
    )


def _file_counts() -> list[Column]:
    return [
        F.count_if(F.col("sample_file") == COUNT_FILE).alias("_n_count"),
        F.count_if(F.col("sample_file") == CONFIDENCE_FILE).alias("_n_conf"),
        F.count_if(F.col("sample_file") == BOX_FILE).alias("_n_box"),
    ]


def build_baseline(samples: DataFrame) -> DataFrame:
    """The 17-column baseline per user, from raw sample lines.

    Same result as ``merge_baselines`` of the three partial baselines, but in
    one aggregation (one shuffle, map-side partial aggregation) instead of
    three aggregations and two joins. Only users with at least one usable line
    in each of the three files get a row.
    """
    m = sample_measures(samples).withColumn("wh", F.col("w"))
    stats = m.groupBy("token").agg(*_file_counts(), *_mean_std(BASELINE_MEASURES))
    complete = (F.col("_n_count") > 0) & (F.col("_n_conf") > 0) & (F.col("_n_box") > 0)
    return stats.where(complete).select(*BASELINE_COLUMNS)


def enrol_wide_summary(samples: DataFrame) -> DataFrame:
    """One wide row per user with any usable sample line: mean and std of every enrolment measure."""
    m = sample_measures(samples)
    cols = ["token"] + [f"{s}_{k}" for s in SUMMARY_MEASURES for k in ("mean", "std")]
    return m.groupBy("token").agg(*_mean_std(SUMMARY_MEASURES)).select(*cols)


def enrolment_norms(samples: DataFrame) -> DataFrame:
    """Mean and standard deviation of every enrolment measure over all users' usable lines, as two rows named by ``summary``."""
    spread = pick_statistics(sample_measures(samples).describe(*SUMMARY_MEASURES))
    return spread.select("summary", *[F.col(m).try_cast("double").alias(m) for m in SUMMARY_MEASURES])


def attach_token(samples: DataFrame, token: DataFrame) -> DataFrame:
    """Stamp the single token of an unkeyed upload on its sample lines.

    ``token`` must hold exactly one row, else the job fails; it is broadcast, so the join never
    shuffles the samples.
    """
    only = F.when(F.count("*") == 1, F.first(F.col(token.columns[0]).cast("string"))).otherwise(
        F.raise_error(F.lit("an upload without keys needs exactly one token")).cast("string"))
    return samples.crossJoin(F.broadcast(token.agg(only.alias("token"))))


def sample_moments(lines: DataFrame) -> DataFrame:
    """Per token, all that a baseline needs of some sample lines, in a form that can be merged with that of further lines.

    ``lines`` come from ``measured_lines``, each once. Every measure has its number of values (``_n``), mean and sum of squared deviations (``_m2``).
    """
    rejected = ~F.col("usable") & (strip_ws(F.col("line")) != "")
    files = {"count_lines": COUNT_FILE, "confidence_lines": CONFIDENCE_FILE, "box_lines": BOX_FILE}
    moments = [e for m in BASELINE_MEASURES for e in (
        F.count(m).alias(f"{m}_n"), F.avg(m).alias(f"{m}_mean"), (F.var_pop(m) * F.count(m)).alias(f"{m}_m2"))]
    return lines.withColumn("wh", F.col("w")).groupBy("token").agg(
        *(F.count_if(F.col("usable") & (F.col("sample_file") == file)).alias(name) for name, file in files.items()),
        F.count_if(rejected).alias("rejected_lines"), *moments)


def merge_moments(old: DataFrame, new: DataFrame) -> DataFrame:
    """The moments of all lines behind two tables of moments (one row per token each) that share no line."""
    both = old.alias("a").join(new.alias("b"), F.col("a.token").eqNullSafe(F.col("b.token")), "full")

    def side(table: str, name: str) -> Column:
        return F.coalesce(F.col(f"{table}.{name}"), F.lit(0))

    merged = [F.coalesce("a.token", "b.token").alias("token"), *(
        (side("a", c) + side("b", c)).alias(c) for c in ("count_lines", "confidence_lines", "box_lines", "rejected_lines"))]
    for m in BASELINE_MEASURES:
        n_a, n_b = side("a", f"{m}_n"), side("b", f"{m}_n")
        apart = side("b", f"{m}_mean") - side("a", f"{m}_mean")
        some = F.when(n_a + n_b > 0, n_a + n_b)
        merged += [(n_a + n_b).alias(f"{m}_n"), (side("a", f"{m}_mean") + apart * n_b / some).alias(f"{m}_mean"),
                   (side("a", f"{m}_m2") + side("b", f"{m}_m2") + apart * apart * n_a * n_b / some).alias(f"{m}_m2")]
    return both.select(*merged)


def baseline_of_moments(moments: DataFrame) -> DataFrame:
    """Per token, the numbers of its sample lines, whether it is ``ready`` to be scored, and the 16 columns of its baseline."""
    lines = ["count_lines", "confidence_lines", "box_lines"]
    measures = [e for m in BASELINE_MEASURES for e in (
        F.col(f"{m}_mean"), F.when(F.col(f"{m}_n") > 1, F.sqrt(F.col(f"{m}_m2") / (F.col(f"{m}_n") - 1))).alias(f"{m}_std"))]
    return moments.select("token", *lines, "rejected_lines", (F.least(*lines) > 0).alias("ready"), *measures)
