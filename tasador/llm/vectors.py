"""Vectors as whole numbers: exact to compare, whatever the order of a sum."""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def with_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows whose ``embedding`` is complete, with ``components``: each of its numbers times ``scale``, rounded down.

    Rows with a NULL vector, or with a NULL or non-finite number in it, are
    dropped. A number that needs more than 32 bits fails the query.
    """
    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite)).withColumn("components", whole)


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; short ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    values, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(len(sizes), width).astype(np.int64)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
