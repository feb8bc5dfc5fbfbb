"""Pairing rows with a vocabulary: one chunk and many give the same grid, also for an empty vocabulary."""

from wayline.operators import orders
from wayline.operators.orders import _vocab_join

from .compare import rows


def _grid(df):
    cols = sorted(df.columns)
    return rows(df.toPandas(), cols)


def test_any_number_of_chunks_gives_the_same_grid(spark, monkeypatch):
    left = spark.createDataFrame([(u, f"x{u % 3}") for u in range(40)], "userid bigint, tag string")
    vocab = spark.createDataFrame([("country", f"c{i}") for i in range(11)] + [("continent", None)],
                                  "dimension string, category string")
    small = _vocab_join(left, vocab)
    monkeypatch.setattr(orders, "VOCAB_CHUNK", 3)
    large = _vocab_join(left, vocab)
    assert small.count() == 40 * 12
    assert _grid(small) == _grid(large)


def test_empty_vocabulary_gives_no_rows(spark):
    left = spark.createDataFrame([(1,)], "userid bigint")
    vocab = spark.createDataFrame([], "tag string")
    out = _vocab_join(left, vocab)
    assert out.columns == ["userid", "tag"] and out.count() == 0
