"""Statistics bundles over a column, all JVM-side aggregate expressions.

``six_stats`` is the bundle used throughout the feature blocks: max, min, mean, exact
median, sample standard deviation and sum, all skipping NULLs and all NULL when there is
no value (a sum of nothing is NULL, not 0). Every one of them has a partial (map-side)
form, so a hot key is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIX = ("max", "min", "mean", "median", "std", "sum")


def six_stats(c: Column | str, prefix: str, names=SIX) -> list[Column]:
    """max, min, mean, median, sample std and sum of ``c`` as doubles named ``{prefix}{stat}``."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    exprs = {
        "max": F.max(x),
        "min": F.min(x),
        "mean": F.avg(x),
        "median": F.median(x),
        "std": F.stddev_samp(x),
        "sum": F.sum(x),
    }
    return [exprs[n].alias(f"{prefix}{n}") for n in names]


def array_six_stats(a: Column, prefix: str) -> list[Column]:
    """The same bundle over the non-NULL elements of an array column (bounded arrays only)."""
    v = F.filter(a.cast("array<double>"), lambda e: e.isNotNull())
    n = F.size(v)
    total = F.aggregate(v, F.lit(0.0), lambda acc, e: acc + e)
    mean = F.when(n > 0, total / n)
    srt = F.array_sort(v)
    mid = F.when(n > 0, (F.get(srt, F.floor((n - 1) / 2).cast("int")) + F.get(srt, F.floor(n / 2).cast("int"))) / 2)
    ss = F.aggregate(v, F.lit(0.0), lambda acc, e: acc + (e - mean) * (e - mean))
    std = F.when(n > 1, F.sqrt(ss / (n - 1)))
    return [
        F.when(n > 0, F.array_max(v)).alias(f"{prefix}max"),
        F.when(n > 0, F.array_min(v)).alias(f"{prefix}min"),
        mean.alias(f"{prefix}mean"),
        mid.alias(f"{prefix}median"),
        std.alias(f"{prefix}std"),
        F.when(n > 0, total).alias(f"{prefix}sum"),
    ]


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` holds, NULL (not 0) when there are none."""
    return F.sum(F.when(cond, F.lit(1)).cast("long"))


def count_when_zero(cond: Column) -> Column:
    """Rows where ``cond`` holds, 0 when there are none."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")), F.lit(0).cast("long"))
