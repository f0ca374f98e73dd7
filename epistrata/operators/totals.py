"""Sums over everyone, adjusted for each cohort by the few people that it concerns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_by_cohort(everyone: DataFrame, changes: DataFrame, ids: Sequence[int], keys: Sequence[str]) -> DataFrame:
    """For each cohort of ``ids``: the totals of ``everyone`` plus the cohort's own ``changes``.

    ``everyone`` has ``keys`` and one column for each measure, summed without regard to any cohort.
    ``changes`` has ``cohort_id``, ``keys`` and the measures, negative where people of the cohort no
    longer count. People outside a cohort are thus summed once, not once for every cohort. NULL
    keys form groups of their own; a measure that ``everyone`` lacks starts from 0.
    """
    cohort = F.explode(F.array(*[F.lit(i) for i in ids]).cast("array<bigint>")).alias("cohort_id")
    measures = [c for c in changes.columns if c not in ("cohort_id", *keys)]
    return (
        everyone.select(cohort, *everyone.columns)
        .unionByName(changes, allowMissingColumns=True)
        .groupBy("cohort_id", *keys)
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    )
