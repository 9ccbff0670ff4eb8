"""Toxicity by a small convolutional text classifier, trained and run in numpy.

A word is the sum of three hashed embeddings: of its letters, and of its
first few, which lets inflected and compound forms share what was learned.
Filters of several widths slide over the whole text, the strongest response
of each is kept, and a logistic layer makes one score of them.

The score depends on the text alone. Thresholds are set per language, so
that the same share of all clean training texts is flagged in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.arrow_words import mix, slices, word_fingerprints
from aerolake.llm.staging import staged
from aerolake.sources.tables import read_table

TRAINING_ROWS = 3000          # labelled texts of either kind that the classifier learns from, at most
BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8                   # per width
PREFIXES = (4, 7)             # bytes of a word that have an embedding of their own
EPOCHS = 14
BALANCE = 0.5                 # 0: every training text weighs the same; 1: either label weighs the same in all
CLEAN_SHARE_FLAGGED = 0.01    # of a language's clean training texts

_LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (words x 3), and for each text the index of its first word."""
    words, begins = word_fingerprints(texts, breaks=~_LETTERS)
    parts = [words, *(word_fingerprints(texts, breaks=~_LETTERS, prefix=p)[0] for p in PREFIXES)]
    rows = [(mix(part, 20 + i) % np.uint64(BUCKETS)).astype(np.int32) for i, part in enumerate(parts)]
    return np.stack(rows, axis=1), begins


@dataclass
class ToxicityModel:
    embeddings: np.ndarray         # BUCKETS x DIMENSIONS
    filters: list[np.ndarray]      # per width: width x DIMENSIONS x FILTERS
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def responses(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each text, and where it starts (-1: none above zero)."""
        vectors = self.embeddings[words].sum(axis=1)
        strongest = np.zeros((len(begins) - 1, len(WIDTHS) * FILTERS), np.float32)
        places = np.full(strongest.shape, -1, np.int64)
        for number, width in enumerate(WIDTHS):
            padded = np.concatenate([vectors, np.zeros((width - 1, DIMENSIONS), np.float32)])
            found = self.biases[number] + sum(
                padded[step:step + len(vectors)] @ self.filters[number][step] for step in range(width))
            columns = slice(number * FILTERS, (number + 1) * FILTERS)
            for text, (begin, end) in enumerate(zip(begins[:-1], begins[1:])):
                end = end - width + 1      # windows stay inside their text
                if end > begin:
                    at = found[begin:end].argmax(axis=0)
                    top = found[begin + at, np.arange(FILTERS)]
                    strongest[text, columns] = np.maximum(top, 0)
                    places[text, columns] = np.where(top > 0, begin + at, -1)
        return strongest, places

    def scores(self, texts: pa.Array) -> np.ndarray:
        strongest, _ = self.responses(*word_buckets(texts))
        return 1 / (1 + np.exp(-np.clip(strongest @ self.weights + self.bias, -30, 30)))


def _telling_buckets(words: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Log-odds of label 1 for the texts in which an embedding row occurs: a starting point for training."""
    seen = np.zeros((2, BUCKETS))
    for label, begin, end in zip(labels, begins[:-1], begins[1:]):
        seen[label, np.unique(words[begin:end])] += 1
    texts = np.bincount(labels, minlength=2)
    odds = np.log((seen[1] + 0.5) / (texts[1] + 1)) - np.log((seen[0] + 0.5) / (texts[0] + 1))
    return np.clip(odds * np.minimum(1, seen.sum(axis=0) / 10), -3, 3) / 3


def label_weights(sampled: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Weight of a training text by its label, from how many texts of each label were sampled and are present.

    The sampled texts of a label together weigh as much as all that are present would.
    """
    share = (present / present.sum()) / (sampled / sampled.sum())
    return share * (present.sum() / (2 * present)) ** BALANCE


def train(texts: pa.Array, labels: np.ndarray, present: np.ndarray | None = None, seed: int = 0) -> ToxicityModel:
    """Fit a model to texts with labels 0 and 1. With one kind of label only, every text scores alike.

    ``present`` has the number of texts of each label where ``texts`` are a sample.
    """
    draw = np.random.default_rng(seed)
    words, begins = word_buckets(texts)
    model = ToxicityModel(
        draw.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32),
        [draw.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS], np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), 0.0)
    if len(set(labels.tolist())) < 2:
        model.weights[:], model.bias = 0, (3.0 if len(labels) and labels[0] else -3.0)
        return model
    model.embeddings[:, 0] += _telling_buckets(words, begins, labels)
    for filters in model.filters:
        filters[:, 0] = np.abs(filters[:, 0]) + 0.5
    parameters = [model.embeddings, *model.filters, *model.biases, model.weights]
    squares = [np.full(p.shape, 1e-3, np.float32) for p in parameters]
    sampled = np.bincount(labels, minlength=2)
    bias_square, balance = 1e-3, label_weights(sampled, sampled if present is None else present)
    for _ in range(EPOCHS):
        for chosen in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // 64)):
            own = np.concatenate([words[begins[i]:begins[i + 1]] for i in chosen])
            own_begins = np.concatenate([[0], np.cumsum(begins[chosen + 1] - begins[chosen])])
            strongest, places = model.responses(own, own_begins)
            chance = 1 / (1 + np.exp(-np.clip(strongest @ model.weights + model.bias, -30, 30)))
            error = ((chance - labels[chosen]) * balance[labels[chosen]] / len(chosen)).astype(np.float32)
            steps = [np.zeros_like(p) for p in parameters[1:]]
            steps[-1] = strongest.T @ error
            moved, moves = [], []
            text, column = np.nonzero(places >= 0)
            back = error[text] * model.weights[column]
            for number, width in enumerate(WIDTHS):
                mine = column // FILTERS == number
                at, kernel, push = places[text[mine], column[mine]], column[mine] % FILTERS, back[mine]
                np.add.at(steps[len(WIDTHS) + number], kernel, push)
                for step in range(width):
                    rows = own[at + step]
                    vectors = model.embeddings[rows].sum(axis=1)
                    np.add.at(steps[number][step].T, kernel, push[:, None] * vectors)
                    moved.append(rows)
                    moves.append(np.repeat((push[:, None] * model.filters[number][step][:, kernel].T)[:, None],
                                           rows.shape[1], axis=1))
            rows, home = np.unique(np.concatenate(moved), return_inverse=True)
            change = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(change, home.ravel(), np.concatenate(moves).reshape(-1, DIMENSIONS))
            squares[0][rows] += change ** 2
            model.embeddings[rows] -= 0.02 * change / np.sqrt(squares[0][rows])
            for parameter, square, step in zip(parameters[1:], squares[1:], steps):
                square += step ** 2
                parameter -= 0.02 * step / np.sqrt(square)
            bias_square += float(error.sum()) ** 2
            model.bias -= 0.05 * float(error.sum()) / bias_square ** 0.5
    return model


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
        key: str = "doc_id") -> ToxicityModel:
    """A model from at most ``TRAINING_ROWS`` labelled texts of either kind, weighted by how many there are in all.

    ``labels`` has ``key`` and ``label``, which is 0 or 1; other labels and
    ids without a document don't count. Where there are more texts of a kind,
    those with the smallest hash of their key are used. They are chosen and
    counted by id alone, so only the chosen texts are read.
    """
    known = labels.select(key, F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    known = staged(known.join(docs.select(key), key), "labelled-ids")
    present = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = F.xxhash64(F.lit("training"), F.col(key))
    zero, one = (known.filter(F.col("label") == kind).dropDuplicates([key]).orderBy(order, key).limit(TRAINING_ROWS)
                 for kind in (0, 1))
    chosen = docs.select(key, F.col(text).alias("text")).join(F.broadcast(zero.unionByName(one)), key)
    rows = chosen.toArrow().sort_by([(key, "ascending"), ("label", "ascending")])
    return train(rows.column("text"), rows.column("label").to_numpy().astype(np.int64),
                 np.array([present.get(kind, 0) for kind in (0, 1)]))


def language_thresholds(clean: DataFrame, language: str = "lang") -> dict[str | None, float]:
    """Per language, the score that ``CLEAN_SHARE_FLAGGED`` of the clean texts reach, or 0.5 if that is more.

    Scores count in steps of a millionth and from 0.5 on, so that a language
    has a bounded number of them however many texts it has.
    """
    score = F.greatest(F.floor(F.col("score") * 1_000_000) / 1_000_000, F.lit(0.5))
    return {row[language]: row["threshold"] for row in clean.groupBy(language).agg(
        F.percentile(score, F.lit(1 - CLEAN_SHARE_FLAGGED)).alias("threshold")).collect()}


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """``carry`` columns (all by default) of every row with the ``score`` of its text, from 0 to 1.

    Null and empty texts score as texts without any telling word.
    """
    wanted = [c for c in (docs.columns if carry is None else carry) if c != "score"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            scores = model.scores(batch.column(text)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in wanted), pa.array(scores)],
                                             names=[*wanted, "score"])

    return (docs.select(*dict.fromkeys([*wanted, text]))
            .mapInArrow(rows, docs.select(*wanted).schema.add("score", "double")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no label of the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).filter("toxic is not null").distinct()
    training = labels.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    model = fit(docs, training)
    scored = staged(with_toxicity(docs, model, carry=["doc_id", "lang"]), "toxicity-scores")
    thresholds = language_thresholds(scored.join(training.filter("toxic = 0"), "doc_id"))
    by_language = F.coalesce(*(F.when(F.col("lang").eqNullSafe(F.lit(name)), F.lit(value))
                               for name, value in thresholds.items()), F.lit(0.5))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), by_language.alias("threshold"),
                         (F.col("score") >= by_language).alias("flagged"))
