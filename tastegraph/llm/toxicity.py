"""Score toxicity by the nearest labelled examples.

Texts and examples are TF-IDF vectors over all words of the examples. Each word also counts by how much its use tells
about the label, since the subject of a text would otherwise decide which examples are near. No word's weight is zero, so every
text that shares a word with an example has neighbours. They are exact: an inverted index gives the cosine similarity of all
examples. The lists of common words are kept as a dense matrix, because adding them up entry by entry would take most of the time.

The neighbours vote by closeness. The votes are smoothed with the share of toxic examples, which makes the score a
probability. A text without any word of the examples, an empty or null text among them, gets the share of toxic examples
among those without words.

The model is fitted on at most ``MAX_EXAMPLES`` labelled texts, chosen by the hash of their id, which bounds what is
broadcast. The document frequencies come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tastegraph.llm.frames import without
from tastegraph.llm.words import ALPHANUMERIC, slices, split_words

MAX_EXAMPLES = 6000
#: Bits that a word's use tells about the label at least, so that words without any difference still count.
MIN_INFORMATION = 1e-6
NEIGHBOURS = 15
SMOOTHING = 0.5
#: Words that more than this share of the examples use have dense lists.
COMMON = 0.05
TEXTS_AT_ONCE = 256
#: Weights are multiples of this step, so that sums of their products are exact and don't depend on the order of adding.
STEP = 2.0**-26


def _entropy(share: np.ndarray) -> np.ndarray:
    inside = np.clip(share, 1e-12, 1 - 1e-12)
    return -inside * np.log2(inside) - (1 - inside) * np.log2(1 - inside)


def _label_information(sets: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ascending order, and the bits that a word's use tells about the label.

    Near copies count once: texts with the same four smallest word hashes are taken for copies of each other.
    """
    if not len(sets):
        return np.empty(0, np.uint64), np.empty(0)
    words, place = np.unique(np.concatenate(sets), return_inverse=True)
    sketch = np.unique([hash(s[:4].tobytes()) for s in sets], return_inverse=True)[1]
    texts = np.unique(sketch * 2 + toxic)
    triples = np.unique((place * len(sets) + np.repeat(sketch, [len(s) for s in sets])) * 2 + np.repeat(toxic, [len(s) for s in sets]))
    uses = np.bincount(triples // 2 // len(sets), minlength=len(words))
    toxic_uses = np.bincount(triples // 2 // len(sets), triples % 2, minlength=len(words))
    n, n_toxic = len(texts), (texts % 2).sum()
    others = _entropy((n_toxic - toxic_uses) / np.maximum(n - uses, 1))
    told = _entropy(n_toxic / n) - (uses * _entropy(toxic_uses / np.maximum(uses, 1)) + (n - uses) * others) / n
    return words, np.maximum(told, MIN_INFORMATION)


def _word_uses(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vocabulary's words in a text and how often each is used."""
    own, counts = np.unique(hashes, return_counts=True)
    place = np.searchsorted(vocabulary[:-1], own)
    known = vocabulary[place] == own if len(vocabulary) else np.zeros(len(own), dtype=bool)
    return place[known], counts[known]


@dataclass
class WordLists:
    """For every word the examples that use it, with its weight in each."""

    first: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    n_examples: int

    def entries(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of the words' lists, and the number of entries of each word."""
        sizes = self.first[words + 1] - self.first[words]
        return np.repeat(self.first[words + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum()), sizes

    def __getitem__(self, words: np.ndarray) -> np.ndarray:
        """The weights of some words in all examples, a row for each word."""
        at, sizes = self.entries(words)
        rows = np.zeros((len(words), self.n_examples))
        rows[np.repeat(np.arange(len(words)), sizes), self.examples[at]] = self.weights[at]
        return rows


@dataclass
class ExampleIndex:
    """Labelled examples in an inverted index; ``idf`` has the weight of each word of the vocabulary."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    weights: WordLists
    base_share: float
    blank_share: float

    @classmethod
    def build(cls, vocabulary, idf, ids, labels, uses) -> ExampleIndex:
        labels = np.asarray(labels, dtype=float)
        used = np.array([len(words) > 0 for words, _ in uses], dtype=bool)
        base = float(labels.mean()) if len(labels) else 0.0
        blank = labels[~used]
        rows = np.flatnonzero(used)
        words = np.concatenate([np.empty(0, np.int64), *[uses[i][0] for i in rows]])
        weights = np.concatenate([np.empty(0), *[cls.unit(idf[uses[i][0]] * (1 + np.log(uses[i][1]))) for i in rows]])
        examples = np.repeat(np.arange(len(rows), dtype=np.int32), [len(uses[i][0]) for i in rows])
        order = np.argsort(words, kind="stable")
        first = np.concatenate(([0], np.cumsum(np.bincount(words, minlength=len(vocabulary)))))
        lists = WordLists(first, examples[order], weights[order], len(rows))
        blank_share = float((blank.sum() + SMOOTHING * base) / (len(blank) + SMOOTHING))
        return cls(vocabulary, idf, np.asarray(ids)[rows], labels[rows], lists, base, blank_share)

    @staticmethod
    def unit(vector: np.ndarray) -> np.ndarray:
        return np.maximum(np.rint(vector / np.linalg.norm(vector) / STEP), 1) * STEP

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of every common word in the dense lists, -1 for other words, and these lists."""
        words = np.flatnonzero(np.diff(self.weights.first) > COMMON * self.weights.n_examples)
        row = np.full(len(self.vocabulary), -1)
        row[words] = np.arange(len(words))
        return row, self.weights[words]

    def similarities(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Cosine similarity of every query, given as ``words, weights``, with every example."""
        row, lists = self.common
        dense = np.zeros((len(queries), len(lists)))
        for own, (words, weights) in zip(dense, queries, strict=True):
            own[row[words[row[words] >= 0]]] = weights[row[words] >= 0]
        found = dense @ lists
        for own, (words, weights) in zip(found, queries, strict=True):
            rare = row[words] < 0
            at, sizes = self.weights.entries(words[rare])
            products = self.weights.weights[at] * np.repeat(weights[rare], sizes)
            own += np.bincount(self.weights.examples[at], products, minlength=len(own))
        return found

    @staticmethod
    def best(similar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the ``k`` nearest examples that share a word, the best first."""
        least = np.partition(similar, -k)[-k] if len(similar) > k else 0
        near = np.flatnonzero((similar >= least) & (similar > 0))
        near = near[np.argsort(-similar[near], kind="stable")[:k]]
        return near, similar[near]

    def nearest(self, words: np.ndarray, query: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        return self.best(self.similarities([(words, query)])[0], k)

    def scores(self, texts: list[np.ndarray]) -> Iterator[tuple[float, list]]:
        """For the word hashes of every text the probability of label 1 and the ids of the nearest examples."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            uses = [_word_uses(self.vocabulary, hashes) for hashes in texts[start : start + TEXTS_AT_ONCE]]
            similar = iter(self.similarities([(words, self.unit(self.idf[words] * (1 + np.log(n)))) for words, n in uses if len(words)]))
            for words, _ in uses:
                if not len(words):
                    yield self.blank_share, []
                    continue
                near, closeness = self.best(next(similar), NEIGHBOURS)
                votes = 1 / (1.05 - np.minimum(closeness, 1))
                score = (votes @ self.labels[near] + SMOOTHING * self.base_share) / (votes.sum() + SMOOTHING)
                yield float(score), self.ids[near[:3]].tolist()


def _document_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of all documents, and of those with each word of the vocabulary."""

    known_words = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known_words.value
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for _, part in slices(batch, 0):
                words = split_words(part, ALPHANUMERIC)
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == words.hashes)
                pairs = np.unique(words.text_no[known] * len(vocabulary) + place[known])
                np.add.at(total, pairs % len(vocabulary), 1)
                total[-1] += len(part)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["word", "n"])

    if not len(vocabulary):
        return 0, np.empty(0)
    counts = texts.mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(vocabulary) + 1)
    found[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return int(found[-1]), found[:-1]


def fit_examples(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ExampleIndex:
    """Fit the index on ``labelled`` rows (``id, label``) whose documents are in ``docs``; rows without a label are skipped."""
    labels = labelled.select(F.col("id").alias("labelled_id"), F.col("label").cast("int").alias("label")).filter("label is not null")
    order = F.xxhash64("labelled_id")
    labels = labels.orderBy(order, "labelled_id").limit(MAX_EXAMPLES)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = texts.join(F.broadcast(labels), F.col("id") == F.col("labelled_id"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch, 2):
                split = split_words(texts, ALPHANUMERIC)
                found = [np.unique(split.hashes[a:b], return_counts=True) for a, b in zip(split.first[:-1], split.first[1:], strict=True)]
                lists = [[w.tobytes() for w, _ in found], [c.astype(np.int32).tobytes() for _, c in found]]
                columns = [batch.column(i).slice(first, len(texts)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array(x, pa.binary()) for x in lists]], ["id", "label", "words", "counts"])

    kind = labels.schema["labelled_id"].dataType.simpleString()
    examples = rows.select("labelled_id", "label", "text").mapInArrow(words, f"id {kind}, label int, words binary, counts binary").toPandas().sort_values("id")
    sets = [np.frombuffer(w, np.uint64) for w in examples["words"]]
    vocabulary, information = _label_information(sets, examples["label"].to_numpy() == 1)
    n_docs, frequency = _document_frequencies(texts.select("text"), vocabulary)
    idf = np.log((1 + n_docs) / (1 + frequency)) + 1
    uses = [(np.searchsorted(vocabulary, own), np.frombuffer(n, np.int32)) for own, n in zip(sets, examples["counts"], strict=True)]
    return ExampleIndex.build(vocabulary, idf * information, examples["id"].to_numpy(), examples["label"] == 1, uses)


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, score, evidence``; the evidence lists the ids of the three nearest examples.

    Only the text enters a score. ``labelled`` has the columns ``id`` and ``label`` (1 for toxic).
    """
    index = docs.sparkSession.sparkContext.broadcast(vars(fit_examples(docs, labelled, id_column, text_column)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    example_kind = labelled.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ExampleIndex(**index.value)
        for batch in batches:
            for first, part in slices(batch, 1):
                words = split_words(part, ALPHANUMERIC)
                found = list(known.scores([words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]))
                scores, evidence = pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], evidence_type)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), scores, evidence], ["id", "score", "evidence"])

    evidence_type = pa.list_(to_arrow_type(labelled.schema["id"].dataType))
    return texts.mapInArrow(score, f"id {kind}, score double, evidence array<{example_kind}>")


def drop_toxic(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    scored = score_toxicity(docs, labelled, id_column, text_column)
    return without(docs, id_column, scored.filter(F.col("score") >= limit).select("id"))
