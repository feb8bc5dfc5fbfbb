"""Small table operators: array splitting, feature alignment, spines, subsets, split unions
and report writing."""

import csv
import glob
import os
from wayline.sources.reports import write_report


def test_write_report_tsv(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    path = str(tmp_path / "report")
    write_report(df, path, sep="\t", single_file=True)
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="") as f:
        assert list(csv.reader(f, delimiter="\t")) == [["name", "n"], ["a", "1"], ["b", "2"]]
