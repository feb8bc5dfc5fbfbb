"""Quality rules: line sequence labelling by a linear-chain conditional random field.

Every line of a document is content or boilerplate. The field weighs what a line looks like and
how labels follow one another; Viterbi decoding finds the likeliest labels of all lines together,
and the share of words on content lines decides whether the document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .ragged import starts_of

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5      # share of words in repeated windows
LEAST_CONTENT = 0.5      # share of words on content lines
SAMPLE_PER_CLASS = 1000  # labelled documents of each class that the field is fitted on
SAMPLE_BYTES = 1 << 15   # longer texts are not used for fitting, only judged
FEATURES = 10


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """What each line that holds a word looks like (lines x FEATURES), and its number of words."""
    rows, counts, earlier = [], [], set()
    for line in lines:
        words = line.split()
        if not words:
            continue
        count, symbols = len(words), sum(map(line.count, SYMBOLS))
        rows.append((1.0, line.isupper(), min(1.0, symbols / count), symbols > 0, 1 - len(set(words)) / count,
                     min(1.0, line.count("!") / count), line.rstrip()[-1] in ".?!…\"'", count < 4,
                     line in earlier, min(1.0, len(line) / count / 20)))
        counts.append(count)
        earlier.add(line)
    return np.array(rows, np.float64).reshape(-1, FEATURES), np.array(counts, np.int64)


@dataclass(frozen=True)
class LineField:
    """A two-label field: ``emit`` scores a line's features for content, ``follow[a, b]`` label b after a."""

    emit: np.ndarray
    follow: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        """Likeliest label of every line: 1 content, 0 boilerplate (Viterbi)."""
        scores = (features @ self.emit).tolist()
        (bb, bc), (cb, cc) = self.follow.tolist()
        boiler, content, back = 0.0, scores[0] if scores else 0.0, []
        for score in scores[1:]:
            back.append((content + cb > boiler + bb, content + cc >= boiler + bc))
            boiler, content = max(boiler + bb, content + cb), max(boiler + bc, content + cc) + score
        label = content >= boiler
        found = [label]
        for from_boiler, from_content in reversed(back):
            label = from_content if label else from_boiler
            found.append(label)
        return np.array(found[::-1][:len(scores)], bool)


def fit_field(documents: list[np.ndarray], labels: list[int], steps: int = 150, penalty: float = 1e-3) -> LineField:
    """Maximum likelihood by gradient ascent; all lines of a document carry the document's label."""
    length = np.array([len(d) for d in documents], np.int64)
    order = np.argsort(-length)
    order = order[length[order] > 0]
    length, label = length[order], np.array(labels, np.int64)[order]
    # Lines lie end to end: first all documents' first lines, then the second ones. The documents that
    # have a line t are the first running[t], so one long document takes no room in the others' name.
    running = np.cumsum(np.bincount(length, minlength=1)[::-1])[::-1][1:]
    starts = starts_of(running)
    lines, label_of = np.zeros((starts[-1], FEATURES)), np.zeros(starts[-1], np.int64)
    for place, document in enumerate(order):
        at = starts[:length[place]] + place
        lines[at], label_of[at] = documents[document], label[place]
    emit, follow = np.zeros(FEATURES), np.zeros((2, 2))
    speed = [np.zeros(FEATURES), np.zeros((2, 2))]
    total = max(1, int(length.sum()))
    true_emit = lines[label_of == 1].sum(0)
    true_follow = np.diag(np.bincount(label, length - 1, 2))
    for _ in range(steps if len(order) else 0):
        scores = np.stack([np.zeros(len(lines)), lines @ emit], axis=1)
        move = np.exp(follow)
        forward, backward = np.zeros_like(scores), np.ones_like(scores)
        weight = np.exp(scores - scores.max(1, keepdims=True))
        for t, n in enumerate(running):
            here = slice(starts[t], starts[t + 1])
            forward[here] = weight[here] * (forward[starts[t - 1]:starts[t - 1] + n] @ move if t else 1)
            forward[here] /= forward[here].sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(running) - 1, 0, -1):
            here, before = slice(starts[t], starts[t + 1]), slice(starts[t - 1], starts[t - 1] + running[t])
            ahead = weight[here] * backward[here]
            pair = forward[before, :, None] * move * ahead[:, None]
            expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            backward[before] = ahead @ move.T
            backward[before] /= backward[before].sum(1, keepdims=True)
        both = forward * backward
        content = both[:, 1] / np.maximum(both.sum(1), 1e-300)
        slopes = (true_emit - content @ lines) / total - penalty * emit, (true_follow - expected) / total - penalty * follow
        speed = [0.9 * s + g for s, g in zip(speed, slopes)]
        emit, follow = emit + speed[0], follow + speed[1]
    return LineField(emit, follow)


def fit(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on a bounded sample of ``docs (doc_id, text)`` with ``labels (doc_id, quality)``, 1 for good documents.

    Without labels of both kinds every line counts as content.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(text.split("\n"))[0].ravel() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "lines": pa.array(rows, pa.list_(pa.float64()))})

    sample = labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS, SAMPLE_BYTES).select("text", "label").mapInArrow(
        look, "label int, lines array<double>").toPandas()
    if sample["label"].nunique() < 2:
        return LineField(np.eye(FEATURES)[0], np.zeros((2, 2)))
    return fit_field([np.asarray(lines).reshape(-1, FEATURES) for lines in sample["lines"]], sample["label"].tolist())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    code = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    pairs = np.unique(code[:-1] * len(numbers) + code[1:], return_inverse=True)[1]
    _, window, seen = np.unique(pairs[:-1] * len(numbers) + code[2:], return_inverse=True, return_counts=True)
    starts = seen[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(starts)] |= starts
    return int(covered.sum())


def assess(text: Column, field: LineField) -> Column:
    """Struct of a text's counts, its ``content_share``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``LEAST_WORDS`` words or with more than half of its
    words in repeated windows; NULL counts as empty.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share")

    @F.pandas_udf(", ".join(f"{name} {'double' if name == 'content_share' else 'long'}" for name in names)
                  + ", base_failed boolean, kept boolean")
    def assessed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, lines = text.encode("utf-8", "replace").split(), text.split("\n")
            filled = [line for line in lines if line.strip(" \t\v\f\r")]
            features, counts = line_features(lines)
            share = counts[field.labels(features)].sum() / max(1, counts.sum())
            rows.append((len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
                         len(filled) - len(set(filled)), repeated_words(words), share))
        found = pd.DataFrame(rows, columns=names)
        found["base_failed"] = (found["n_words"] < LEAST_WORDS) | (found["n_repeat_words"] > MOST_REPEATED * found["n_words"])
        found["kept"] = ~found["base_failed"] & (found["content_share"] >= LEAST_CONTENT)
        return found

    return assessed(F.coalesce(text, F.lit("")))


def good_documents(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return docs.withColumn("_quality", assess(F.col(text_col), field)).filter("_quality.kept").drop("_quality")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the field's verdict for all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    field = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", assess(F.col("text"), field).alias("found")).select("doc_id", "found.*")
