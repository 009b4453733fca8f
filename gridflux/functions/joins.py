"""Dimension joins with a checked broadcast.

A dimension is broadcast only when its size is proven below a bound; beyond the
bound the join is left to a shuffle (sort-merge, with AQE's skew handling
splitting hot keys). The proof is either an upper bound established from the
source (every facility dimension has at most as many rows as the catalogue has
unit rows, counted once per job) or, failing that, a capped count of the
dimension itself. Facts are never counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflux.config import DEFAULT, GridConfig


def bounded(dim: DataFrame, cfg: GridConfig = DEFAULT, known_rows: int | None = None) -> DataFrame:
    """`dim` marked for broadcast when it provably holds at most the configured bytes.

    `known_rows` is an upper bound proven by the caller; without one, the
    catalogue bound of `cfg` is used, and without that the dimension is
    counted (at most limit + 1 rows are read).
    """
    limit = cfg.broadcast_max_bytes // row_bytes(dim.schema)
    n = known_rows if known_rows is not None else cfg.dimension_rows
    if n is None:
        n = dim.limit(limit + 1).count()
    return F.broadcast(dim) if n <= limit else dim


def row_bytes(schema: T.StructType) -> int:
    """A generous size of one row in memory: 64 bytes for text, 16 for anything else, nested fields one by one."""
    def size(kind: T.DataType) -> int:
        return row_bytes(kind) if isinstance(kind, T.StructType) else 64 if isinstance(kind, T.StringType) else 16

    return sum(size(field.dataType) for field in schema.fields) or 1


def join_dim(fact: DataFrame, dim: DataFrame, on, how: str = "inner", cfg: GridConfig = DEFAULT) -> DataFrame:
    """Join a fact to a dimension, broadcasting the dimension only when it is proven small."""
    return fact.join(bounded(dim, cfg), on, how)


def key_eq(left: DataFrame, right: DataFrame, *names: str) -> Column:
    cond = None
    for n in names:
        c = left[n] == right[n]
        cond = c if cond is None else cond & c
    return cond
