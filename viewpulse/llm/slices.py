"""Slices of a table by id, so that the rows of one frequent key can be dealt to several tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_slice(rows: DataFrame, id_col: str, slices: int = 128) -> Column:
    """The number of the slice that a row's id falls into; slices are in order of ids
    and hold about the same number of rows.

    Work it out before rows are exploded: it compares an id with every cut.
    """
    id_ = F.col(f"`{id_col}`").cast("long")
    cuts = rows.agg(F.percentile_approx(id_, [i / slices for i in range(1, slices)], 10 * slices)).first()[0] or []
    return F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>"), lambda cut: cut < id_))
