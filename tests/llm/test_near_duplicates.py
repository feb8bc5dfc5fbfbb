"""SimHash groups, lattice hashing and connected components against brute force."""

from itertools import combinations

import numpy as np
import xxhash

from wayline.llm.components import connected_components
from wayline.llm.lattice import near_vectors
from wayline.llm.simhash import byte_triples, keep_first_of_group, near_duplicates

DOCS = "doc_id long, text string, fp string"  # "fp" also names a column inside the operator


def groups(nodes, linked):
    """Smallest node reachable, by repeated relaxation."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (131, 130), (130, 131)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = groups({n for e in edges for n in e}, edges)
    assert found == {n: c for n, c in expected.items() if n != 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_any_four_positions_hold_a_triple():
    assert len(byte_triples()) == 20
    assert all(any(set(t) <= set(four) for t in byte_triples()) for four in combinations(range(8), 4))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = np.random.default_rng(3)
    base = [f"w{n}" for n in rng.integers(0, 500, 400)]
    texts = [None, "", " \t\n", "One two", "one TWO", "É one", "é one"]
    for i in range(30):
        changed = list(base)
        for place in rng.integers(0, 400, i % 5):
            changed[place] = f"x{i}"
        texts.append(" ".join(changed))
    texts += ["long " * 70_000, " ".join(f"a{n}" for n in range(300))]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    linked = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups(prints, linked)
    kept = keep_first_of_group(spark.createDataFrame(rows + rows[:3] + [(None, "no id", "kept")], DOCS))
    assert kept.columns == ["doc_id", "text", "fp"]
    assert {r.doc_id for r in kept.collect()} == {*groups(prints, linked).values(), None}
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_lattice_groups(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + rng.standard_normal(16) * rng.choice([0.02, 0.04, 0.06])).tolist() for c in centres for _ in range(4)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(500 + i, vectors[0], 0) for i in range(5)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, [float("nan")] * 16, 0),
           (905, vectors[0], None), (906, [1e-30 * x for x in vectors[1]], 1), (907, vectors[0][:8], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors(frame).collect()}
    usable = rows + [odd[6], odd[7]]
    linked = []
    for (a, v, x), (b, w, y) in combinations(usable, 2):
        if x == y and len(v) == len(w):
            v, w = np.array(v), np.array(w)
            if v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                linked.append((a, b))
    expected = groups([r[0] for r in rows + odd], linked)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_links == sum(i in pair for pair in linked) and r.kept == (expected[i] == i) for i, r in found.items())
    assert near_vectors(frame.limit(0)).count() == 0


def test_one_id_with_different_texts(spark):
    river, court = (" ".join(f"{word}{n}" for n in range(60)) for word in ("river", "court"))
    rows = [(7, river, ""), (7, court, ""), (9, court, ""), (9, river, "x"), (9, "something else entirely", "")]
    kept = keep_first_of_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(7, river), (7, court), (9, "something else entirely")])


def test_unusable_vector_beside_a_usable_one(spark):
    rows = [(1, [1.0] * 8, 0), (1, None, 0), (2, [1.0] * 8, 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links) for r in found) == [(1, 0), (1, 1), (2, 1)]
