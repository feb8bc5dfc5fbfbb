"""Report tables (importances, evaluation summaries, comparisons) written as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Write ``df`` as headered CSV (``sep=","``) or TSV (``sep="\\t"``) under ``path``.

    ``single_file`` gathers the rows into one part file; use it only for small reports
    (summaries, importances), never for per-user tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
