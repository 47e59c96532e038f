"""Steps that the operations on embeddings share."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has a direction, with `unit`, the vector at length 1 in double precision.

    Leaves out null and zero vectors, those with null or non-finite components,
    and those of another length than most vectors have.
    """
    double = F.col(vector).cast("array<double>")
    norm = F.sqrt(F.aggregate(double, F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    sound = rows.where(F.col(vector).isNotNull() & finite & (norm > 0))
    length = sound.agg(F.mode(F.size(vector))).first()[0] or 0
    return sound.where(F.size(vector) == length).withColumn("unit", F.transform(double, lambda x: x / norm))


def fit_centres(rows: DataFrame, vector: Column, number: int, measure: str, seed: int = 3) -> np.ndarray:
    """Cluster centres by k-means over all rows; one centre at the origin if `number` is below 2."""
    features = rows.select(array_to_vector(vector).alias("features"))
    if number < 2:
        return np.zeros((1, len(first["features"]) if (first := features.first()) else 0))
    model = KMeans(k=number, distanceMeasure=measure, maxIter=6, initSteps=2, seed=seed).fit(features)
    return np.array(model.clusterCenters())


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long arrays of doubles as the rows of a matrix."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)
