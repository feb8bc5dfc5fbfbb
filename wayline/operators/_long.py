"""Turning a wide per-user aggregate into long (user, type, ...) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, keep: list[str], label: str, labels, build) -> DataFrame:
    """For each value ``v`` of ``labels`` emit one row: ``keep`` columns, ``label`` = v, then
    the named columns returned by ``build(v)`` (a list of aliased Columns)."""
    rows = []
    for v in labels:
        fields = [F.lit(v).alias(label)] + list(build(v))
        rows.append(F.struct(*fields))
    return df.select(*keep, F.inline(F.array(*rows)))


def lit_of(v, typ: str) -> Column:
    return F.lit(v).cast(typ)
