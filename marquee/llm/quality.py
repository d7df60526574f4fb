"""Quality classification by nearest-neighbour voting on latent-semantic vectors.

Texts are described by their words, weighted by how few of all documents hold
them, and by the shapes of these words: runs of lower-case letters, capitals,
digits and each punctuation mark, and whether a word repeats the one before it.
Words tell what a text says; shapes carry over to words and languages never seen.
Both are hashed to a fixed number of features.  Singular value decompositions of
the labelled sample's weighted counts, one for words and one for shapes, give the
latent directions.  The labelled vectors, at most ``MAX_LABELLED``, are broadcast,
and every document is compared with all of them by blocked matrix products.  Its
nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.language_id import held_out
from marquee.llm.words import Words, span_hashes, word_runs
from marquee.session import materialize

MAX_LABELLED = 4000
WORD_BITS, SHAPE_BITS = 18, 14
WORD_FEATURES = 1 << WORD_BITS
FEATURES = WORD_FEATURES + (1 << SHAPE_BITS)
DIMENSIONS = 48  # of words and of shapes each
NEIGHBOURS = 15
THRESHOLD = 0.7  # the least score of a good text
_REPEAT = np.uint64(0xA5A5A5A5A5A5A5A5)

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[97:123] = _CLASS[128:] = ord("a")
_CLASS[65:91] = ord("A")
_CLASS[48:58] = ord("0")
_LETTER = np.isin(_CLASS, [ord(c) for c in "aA0"])


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of letters and digits, in lower case.

    Characters of Chinese, Japanese and Thai, which put no spaces between words, are runs of their own.
    """
    raw = words.lower
    letter, lone = _LETTER[raw], (raw >= 0xE3) & (raw <= 0xE9)
    lone[:-1] |= (raw[:-1] == 0xE0) & (raw[1:] >= 0xB8) & (raw[1:] <= 0xBB)
    edge = ~letter | lone
    edge[1:] |= ~letter[:-1]
    edge[3:] |= lone[:-3]
    edge[words.start] = True
    place = np.flatnonzero(edge)
    real = letter[place]
    start, end = place[real], np.append(place[1:], len(raw))[real]
    return words.text_of_word()[np.searchsorted(words.start, start, side="right") - 1], span_hashes(raw, start, end)


def word_shapes(words: Words) -> np.ndarray:
    """A hash of each word's shape; a repetition of the word before it has a shape of its own."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    kind = _CLASS[words.raw]
    turn = np.ones(len(kind), bool)
    turn[1:] = kind[1:] != kind[:-1]
    turn[words.start] = True
    place = np.concatenate([[0], np.cumsum(turn)])
    shape = span_hashes(kind[turn], place[words.start], place[words.end])
    again = np.zeros(len(shape), bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    again[words.first[:-1][words.counts() > 0]] = False
    shape[again] = _REPEAT
    return shape


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, count) triples sorted by text and feature; shapes follow the words."""
    if not len(words.start):
        return (np.zeros(0, np.int64),) * 3
    text, term = _terms(words)
    shape = WORD_FEATURES + (word_shapes(words) >> np.uint64(64 - SHAPE_BITS)).astype(np.int64)
    feature = np.concatenate([(term >> np.uint64(64 - WORD_BITS)).astype(np.int64), shape])
    pair, n = np.unique(np.concatenate([text, words.text_of_word()]) * FEATURES + feature, return_counts=True)
    return pair // FEATURES, pair % FEATURES, n


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in word_runs(batch.column(1)):
            text, feature, n = _features(words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, end - row).take(pa.array(text)), pa.array(feature, pa.int32()), pa.array(n)],
                ["item", "feature", "n"])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's number of texts with each feature, and of all texts under the number FEATURES."""
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for row, end, words in word_runs(batch.column(0)):
            total += np.bincount(_features(words)[1], minlength=FEATURES + 1)
            total[FEATURES] += end - row
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["feature", "n"])


def _product(dense: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Each row of ``dense`` times a sparse matrix of ``n`` columns, given as triples sorted by column."""
    out = np.zeros((len(dense), n), np.float32)
    if len(columns):
        heads = np.flatnonzero(np.concatenate([[True], columns[1:] != columns[:-1]]))
        for line, sums in zip(dense, out):
            sums[columns[heads]] = np.add.reduceat(line[rows] * values, heads)
    return out


class LatentSpace:
    """Leading singular directions of the labelled texts' weighted counts of some features."""

    def __init__(self, items: np.ndarray, features: np.ndarray, counts: np.ndarray, weights: np.ndarray, n: int):
        known, column = np.unique(features, return_inverse=True)
        self.place = np.full(FEATURES, -1, np.int32)
        self.place[known] = np.arange(len(known))
        weights = weights[known].astype(np.float32)
        value = np.log1p(counts).astype(np.float32) * weights[column]
        value /= np.sqrt(np.bincount(items, value.astype(np.float64) ** 2, n))[items].astype(np.float32)
        turned = np.argsort(column, kind="stable")
        across = lambda x: _product(x, column, items, value, n)
        down = lambda x: _product(x, items[turned], column[turned], value[turned], len(known))
        # Subspace iteration from a random start finds the leading directions without a dense matrix.
        basis = np.random.default_rng(1).normal(size=(DIMENSIONS + 16, n)).astype(np.float32)
        for _ in range(8):
            basis = np.ascontiguousarray(np.linalg.qr(across(down(basis)).T)[0].T)
        right = down(basis)
        size, turn = np.linalg.eigh((right @ right.T).astype(np.float64))
        keep = np.flatnonzero(size > 1e-6 * max(size.max(), 1e-6))[::-1][:DIMENSIONS]
        self.directions = (turn[:, keep] / np.sqrt(size[keep])).T.astype(np.float32) @ right * weights

    def vectors(self, text: np.ndarray, feature: np.ndarray, n: np.ndarray, texts: int) -> np.ndarray:
        """Unit vectors of ``texts`` texts from triples sorted by text; zero without any known feature."""
        at = self.place[feature]
        keep = at >= 0
        return _unit(_product(self.directions, at[keep], text[keep], np.log1p(n[keep]).astype(np.float32), texts).T)


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    """Labelled latent vectors and the projections that lead to them."""

    def __init__(self, items: np.ndarray, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        """Triples sorted by item, the items' labels, and every feature's weight."""
        self.spaces = [LatentSpace(items[part], features[part], counts[part], weights, len(labels))
                       for part in (features < WORD_FEATURES, features >= WORD_FEATURES)]
        self.labelled = self._join(items, features, counts, len(labels))
        self.labels, self.prior = labels.astype(np.float32), float(labels.mean())

    def _join(self, text: np.ndarray, feature: np.ndarray, n: np.ndarray, texts: int) -> np.ndarray:
        return _unit(np.hstack([space.vectors(text, feature, n, texts) for space in self.spaces]))

    def vectors(self, words: Words) -> np.ndarray:
        return self._join(*_features(words), len(words.first) - 1)

    def scores(self, words: Words) -> np.ndarray:
        """Probability of label 1; texts without any known feature get the labelled share of 1."""
        v, k = self.vectors(words), min(NEIGHBOURS, len(self.labels))
        out = np.full(len(v), self.prior)
        for a in range(0, len(v), 256):
            cosine = v[a : a + 256] @ self.labelled.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8
            total = weight.sum(axis=1)
            some = total > 0
            out[a : a + 256][some] = ((weight * self.labels[near]).sum(axis=1)[some] / total[some])
        return np.clip(out, 0, 1)


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourVote | None:
    """Learn from labelled documents: those of ``labels`` (doc_id, quality 0 or 1), at most ``max_labelled`` of them.

    Which ones are taken depends on a hash of the id.  Repeated or contradicting
    labels of an id count by their mean.  Features are weighted by the share of all
    ``documents`` that hold them.  None when no document is labelled.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.round(F.avg("quality")).cast("int").alias("quality"))
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    chosen = materialize(marks.join(texts.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    marked = {r.doc_id: r.quality for r in chosen.collect()}
    if not marked:
        return None
    held = np.zeros(FEATURES + 1)
    found = documents.select("text").mapInArrow(_count_documents, "feature int, n bigint").groupBy("feature").agg(
        F.sum("n").alias("n")).toArrow()
    held[found["feature"].to_numpy()] = found["n"].to_numpy()
    rows = texts.join(chosen, "doc_id", "left_semi").mapInArrow(
        _count_features, "item bigint, feature int, n bigint").groupBy("item", "feature").agg(F.sum("n").alias("n")).toArrow()
    ids = np.array(sorted(marked))
    items, features, counts = np.searchsorted(ids, rows["item"].to_numpy()), rows["feature"].to_numpy(), rows["n"].to_numpy()
    order = np.lexsort((features, items))
    return NeighbourVote(items[order], features[order], counts[order], np.array([marked[i] for i in ids]),
                         np.log(1 + held[FEATURES] / np.maximum(held[:FEATURES], 1)))


def score_quality(documents: DataFrame, model: NeighbourVote | None) -> DataFrame:
    """(doc_id, score) for every whole text; score is 0.5 throughout when there was nothing to learn from."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_LABELLED and FEATURES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in word_runs(batch.column(1)):
                score = np.full(end - row, 0.5) if shared.value is None else shared.value.scores(words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(score, pa.float64())],
                                                 ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, score double")


def keep_good(documents: DataFrame, model: NeighbourVote | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, whose score reaches ``threshold``; all of them when there was nothing to learn from."""
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in word_runs(batch.column(text)):
                yield batch.slice(row, end - row).filter(pa.array(shared.value.scores(words) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality(documents, labels.where(~held_out(4)))
    return score_quality(documents, model).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
