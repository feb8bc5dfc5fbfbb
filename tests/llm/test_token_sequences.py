"""Packed sequences and aligned tokens, against the tokenizer libraries and plain Python."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wayline.llm import packing, token_alignment
from wayline.llm.byte_encoder import ByteEncoder

ODD = [None, "", " ", "  two  spaces \n\n x", "a b　c", "it's 12 o'clock!!", "naïve Ünïcode 日本語 🙂", "word " * 20_000, "▁ a",
       "an <|endoftext|> inside<|endoftext|>", "ｗｉｄｅ ﬁ é", "a\0b\t"]


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def rows():
    draw, parts = random.Random(1), ["ab", "the ", " ", "\n", "\t", "'s", "1", ".", "!", "é", "日", " station", "ing"]
    texts = ODD + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 300))) for _ in range(80)]
    return [(i, t, i, "s") for i, t in enumerate(texts)] + [(3, ODD[3], 3, "s"), (3, "other", 3, "s"), (None, "no id", 0, "s")]


SCHEMA = "doc_id long, text string, row int, ids string"


def test_ids_equal_the_library_for_all_characters():
    library, encoder = Tokenizer.from_str(vocabulary()), ByteEncoder(vocabulary())
    for start in range(0, 0x20000, 64):
        text = "".join(f"a{c}b1{c}2 {c}!{c}" for c in map(chr, range(start, start + 64)) if not 0xD800 <= ord(c) < 0xE000)
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    spaces = " " * 1_500_000 + "x"  # more than the faster library can take
    assert encoder.encode(spaces).tolist() == library.encode(spaces, add_special_tokens=False).ids
    plain = ByteEncoder(vocabulary(), plain_specials=True).encode("<|endoftext|>")
    assert len(plain) > 1 and encoder.encode("<|endoftext|>").tolist() == [50256]


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packed_pieces_hold_every_id_once(spark, rows):
    library = Tokenizer.from_str(vocabulary())
    frame = spark.createDataFrame(rows, SCHEMA)
    found = packing.pack(frame, vocabulary()).collect()
    by_document, sequences = defaultdict(list), defaultdict(list)
    for piece in found:
        assert len(piece.ids) == 4 * piece.length
        by_document[piece.id, piece.doc_tokens].append((piece.start, bytes(piece.ids)))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    expected = defaultdict(list)
    for number, text, *_ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        expected[number, len(ids) // 4].append(ids)
    assert {key: b"".join(ids for _, ids in sorted(pieces)) for key, pieces in by_document.items()} == {
        key: b"".join(ids) for key, ids in expected.items()}
    lengths = [sum(length for _, length in pieces) for pieces in sequences.values()]
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(length for _, length in pieces[:i]) for i in range(len(pieces))]
    assert all(length <= 1024 and length & length - 1 == 0 for length in lengths) and 1024 in lengths
    assert packing.pack(frame.limit(0), vocabulary()).count() == 0


def test_similar_documents_share_sequences(spark):
    draw, topics = random.Random(4), ["river boat fish water bank net", "court judge law case jury plea", "stove pan salt onion oil heat"]
    rows = [(i, " ".join(draw.choice(topics[i % 3].split()) for _ in range(100)), i, "") for i in range(300)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA), vocabulary()).select("id", "sequence_id").collect()
    held = defaultdict(Counter)
    for piece in pieces:
        held[piece.sequence_id][piece.id % 3] += 1
    assert sum(max(c.values()) for c in held.values()) > 0.8 * len(pieces)


def plain_alignment(text, library, pieces):
    """Groups of one text from the sets of all ends, and its links."""
    def piece(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    whole = b" " + (text or "").encode()
    b_ids = pieces.encode(text or "")
    if not text or b"".join(map(piece, b_ids)) != whole:
        return [], [], [], []
    a_ids = library.encode(" " + text, add_special_tokens=False).ids
    ends = [{}, {}]
    for side, sizes in enumerate(([len(library.id_to_token(i)) for i in a_ids], [len(piece(i)) for i in b_ids])):
        for i, at in enumerate(np.cumsum(sizes).tolist()):
            ends[side][at] = i
    groups, links, a, b = [], [], 0, 0
    for at in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0][at] + 1, ends[1][at] + 1
        groups.append(",".join(map(str, a_ids[a:i])) + "|" + ",".join(map(str, b_ids[b:j])))
        links.append((a_ids[i - 1], b_ids[j - 1]))
        a, b = i, j
    return a_ids, b_ids, groups, links


def test_alignment_matches_the_sets_of_ends(spark, rows, tmp_path):
    library = Tokenizer.from_str(vocabulary())
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_FILE))
    rows = [(i, text, i, "s") for i, (_, text, *_) in enumerate(rows)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {number: plain_alignment(text, library, pieces) for number, text, *_ in rows}
    counts = Counter(link for *_, links in expected.values() for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = token_alignment.aligned_tokens(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and any(not r.n_a and rows[r.doc_id][1] for r in found)
    for row in found:
        a, b, groups, links = expected[row.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(row) == (row.doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
                              sum(counts[x] for x in links), digest)


def test_alignment_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.aligned_tokens(spark, str(tmp_path)).count() == 0
    assert packing.packed_sequences(spark, str(tmp_path)).count() == 0
