"""Recommendation lists: from model predictions to five distinct hotel clusters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clusters appended after the model predictions, in this order, when fewer than five are distinct.
DEFAULT_CLUSTERS = (91, 41, 65, 48)
N_RECOMMENDATIONS = 5
N_LABELS = 100


def candidate_list(*predictions: Column) -> Column:
    """The predictions in the given order, skipping missing ones."""
    return F.filter(F.array(*predictions), lambda p: p.isNotNull())


def pad_defaults(candidates: Column, defaults=DEFAULT_CLUSTERS, use_first: int = 3, k: int = N_RECOMMENDATIONS
                 ) -> Column:
    """Distinct values of the first ``use_first`` candidates, then the first ``k - size`` defaults not yet present."""
    d = F.array_distinct(F.slice(candidates, 1, use_first))
    extra = F.slice(F.array(*[F.lit(int(v)) for v in defaults]), F.lit(1), F.greatest(F.lit(k) - F.size(d), F.lit(0)))
    return F.array_union(d, extra)


def pad_random(labels: Column, key: Column, k: int = N_RECOMMENDATIONS, n_labels: int = N_LABELS, seed: int = 0
               ) -> Column:
    """Fill ``labels`` up to ``k`` with other labels ``0 .. n_labels-1`` in a seeded order per ``key``."""
    others = F.array_except(F.sequence(F.lit(0), F.lit(n_labels - 1)), labels)
    keyed = F.transform(others, lambda lab: F.struct(F.xxhash64(F.lit(seed), key, lab).alias("h"), lab.alias("l")))
    ordered = F.transform(F.array_sort(keyed), lambda s: s["l"])
    missing = F.lit(k) - F.size(labels)
    return F.when(missing > 0, F.concat(labels, F.slice(ordered, F.lit(1), missing))).otherwise(labels)


def format_recommendations(labels: Column) -> Column:
    """Labels as text, each preceded by one space (``' 1 2 3 91 41'``)."""
    return F.concat(F.lit(" "), F.array_join(labels, " "))
