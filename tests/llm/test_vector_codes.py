"""Vector compression against plain rounds that measure every distance."""

import numpy as np

from wayline.llm.vector_codes import compress, vector_codes


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks with Python's whole numbers, for vectors of one length in the order of their ids."""
    whole = np.floor(4096 * np.array(vectors, np.float64)).astype(np.int64)
    cut = whole.reshape(len(whole), parts, -1)
    codes, error, books = np.zeros((len(whole), parts), int), np.zeros(len(whole), np.int64), []
    for part in range(parts):
        book = cut[:entries, part].copy()
        for done in range(rounds + 1):
            distance = ((cut[:, part, None] - book[None]) ** 2).sum(2)
            codes[:, part] = distance.argmin(1)
            if done < rounds:
                for entry in set(codes[:, part].tolist()):
                    book[entry] = cut[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()
        error += distance.min(1)
        books.append(book)
    return codes, error, np.array(books)


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 32))
    vectors = np.round(centres[rng.integers(0, 30, 3000)] + 0.4 * rng.standard_normal((3000, 32)), 3)
    vectors[5] = vectors[3]                       # equal entries from the start
    vectors[100:400] = np.sign(vectors[100:400])  # many ties
    vectors[7, 3] = 3000.0
    codes, error, books = plain_codes(vectors)
    rows = [(i, v, None if i % 3 else i % 2, "x") for i, v in enumerate(vectors.tolist())]
    odd = [(-1, None, 1, "x"), (-2, [None] + [1.0] * 31, 1, "x"), (-3, [float("nan")] * 32, 1, "x"), (-4, [float("inf")] + [0.0] * 31, 1, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    found, found_books = compress(frame)
    assert (found_books.entries == books).all()
    assert {r.id: (list(r.code), r.error) for r in found.collect()} == {i: (codes[i].tolist(), error[i]) for i in range(3000)}


def test_few_short_and_repeated_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (None, [0.5], None), (2, [], "a"), (3, [1e30] * 9, "b")]
    found, books = compress(spark.createDataFrame(rows, schema))
    assert books.entries.shape == (8, 5, 2)
    assert sorted(r.error for r in found.collect()) == [0] * 5
    found, _ = compress(spark.createDataFrame(rows, schema).filter("vec_id > 5"))
    assert found.columns == ["id", "label", "code", "error"] and found.count() == 0


def test_table_of_codes(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 16)).round(2)
    rows = [(i, v, None if i % 4 == 0 else i % 4) for i, v in enumerate(vectors.tolist())]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, error, _ = plain_codes(vectors)
    found = {r.vec_id: r for r in vector_codes(spark, str(tmp_path)).collect()}
    for i in range(300):
        assert found[i].code == "".join(f"{c:02x}" for c in codes[i])
        assert (found[i].error, found[i].label_error) == (error[i], error[i % 4::4].sum())
