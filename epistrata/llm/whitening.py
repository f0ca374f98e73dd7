"""Embeddings projected on their leading principal components and scaled to unit variance.

The covariance matrix is never built. Its leading eigenvectors come from a Jacobi-Davidson iteration
on the driver that only asks for products of the covariance with a few vectors; each product is one
pass of Spark over all embeddings. Entries are integers, so that sums and centring are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.llm.eigenpairs import EPS, leading_eigenpairs
from epistrata.llm.tables import saved

COMPONENTS = 8


def fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, vector)``: every entry of ``embedding`` times ``scale``, rounded down to a long.

    Rows whose embedding is null, or has an entry that is null or not finite, are dropped.
    """
    entry = F.col("embedding").cast("array<double>")
    finite = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(entry, lambda c: F.floor(c * scale).cast("long")).alias("vector"))


def _rows(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(rows)`` over all rows of all tasks, as a flat array.

    A task sends one row for each entry of the result, however many vectors it has read.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch["vector"])).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(sums)])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The rows of ``vectors(vec_id, vector array<long>)`` on their leading ``components``, whitened.

    Returns for each row and component: ``vec_id``; ``component``, numbered from 1 by falling variance; ``n``, the
    number of vectors; ``deviation decimal(38, 0)``, the exact sum of squares of n times the vector less the sum of
    all; ``whitened``, the centred vector on the component over its standard deviation; ``explained``, the
    component's share of the variance; and ``identity_error``, the largest difference between the covariance of
    all ``whitened`` and the identity matrix. Covariances have the divisor n.

    Null and empty vectors, those with a null entry, and those of another length than most have are left
    out. Components without variance are too, so equal vectors, or an empty table, give no rows. Repeated
    rows count each for itself, and other columns are ignored.
    """
    usable = saved(vectors.filter("size(vector) > 0 and forall(vector, c -> c is not null)").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")), "vectors")
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = lengths or (0, 0)
    usable = usable.filter(F.size("vector") == size)
    sums = _total(usable, lambda x: x.sum(0), "long") if n else np.empty(0)

    def centred(x: np.ndarray) -> np.ndarray:
        # The difference of two large integers is exact; only the division rounds.
        return (n * x - sums) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)

        return _total(usable, part, "double").reshape(block.shape) / n

    variance = _total(usable, lambda x: (centred(x) ** 2).sum(0), "double").sum() / n if n else 0.0
    values, axes = leading_eigenpairs(product, size, components) if variance else (np.empty(0), np.empty((size, 0)))
    varied = values > size * EPS * values.max(initial=0)
    values, axes = values[varied], axes[:, varied]
    scaled, k = axes / np.sqrt(values), len(values)
    error = 0.0
    if k:
        mean = _total(usable, lambda x: (centred(x) @ scaled).sum(0), "double") / n

        def spread(x: np.ndarray) -> np.ndarray:
            w = centred(x) @ scaled - mean
            return w.T @ w

        error = float(np.abs(_total(usable, spread, "double").reshape(k, k) / n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _rows(batch["vector"])
                parts = n * x - sums
                # Squares beyond 64 bits are added as Python's integers.
                if float(np.abs(parts).max()) ** 2 * size >= 2**62:
                    parts = parts.astype(object)
                deviation = pa.array((parts * parts).sum(1).tolist(), pa.decimal128(38, 0))
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), deviation.take(pa.array(each)),
                     pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(values / variance, len(x)))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    return usable.mapInArrow(project, "vec_id long, component int, deviation decimal(38, 0), whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
