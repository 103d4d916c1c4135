"""Vectors as whole numbers, so that results are exact and the same on every cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 27  # sums over a hundred products of such numbers fit 64 bits


def whole_vectors(rows: DataFrame, id_column: str, vector: str, scale: int, length: int | None = None) -> DataFrame:
    """(id, v): ``floor(scale * x)`` of every component x, as integers.

    Vectors that are NULL or hold a NULL or non-finite component are left out, and so are those without
    ``length`` components if that is given. Results beyond ``LIMIT`` on either side are set to it.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = rows.where(F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
    if length is not None:
        kept = kept.where(F.size(vector) == length)
    scaled = F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * scale))).cast("int"))
    return kept.select(F.col(id_column).cast("long").alias("id"), scaled.alias("v"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``vectors`` as a matrix; shorter ones end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(vectors), width), np.int64)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled
