"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and of word pairs are kept on a logarithmic scale: an n-gram
seen about ``2 ** level`` times is put into a Bloom filter once for each
level up to its own. To read a count, the filter is asked for level after
level until it says no. The smoothed probability of a word after another
comes from such probes alone. Beside it stands an exact table of word
counts, for the plain unigram score.

The filter grows with the number of distinct n-grams. It is built in
segments by the tasks that hold the counts and broadcast in parts of at most
``PART_BYTES``. A larger filter takes several passes over the texts, each of
which adds the tokens that its part knows about, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.arrow_words import mix, slices, word_fingerprints
from aerolake.llm.staging import free_name, staged
from aerolake.sources.tables import read_table

BITS = 8                      # of the filter per level of an n-gram
PROBES = 4                    # bits that an entry sets
PART_BYTES = 512 << 20
SLICE_TEXT = 8 << 20          # text whose n-grams are counted together before they are sent on
PAIR_BYTES = 6                # of a word pair's fingerprint while it travels
PAIR_SHARE = 0.2              # weight of word pairs in a probability; single words have the rest
ADDED = 0.1                   # to every word count

_END = np.uint64(0x51ED270B9F1E7A33)     # the token after the last word of a text
_SPREAD = np.uint64(0x632BE59BD9B4E019)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, the token before each, and where each text begins (one more at the end).

    Every text ends in an end token, which also stands before its first word.
    """
    words, begins = word_fingerprints(texts)
    tokens = np.insert(words, begins[1:], _END)
    before = np.empty_like(tokens)
    before[1:], before[:1] = tokens[:-1], _END
    return tokens, before, begins + np.arange(len(begins))


def _pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Fingerprints of tokens with the one before each; of their 8 bytes, those that don't travel are zero."""
    unused = np.uint64(8 * (8 - PAIR_BYTES))
    return mix(before * _SPREAD + tokens, 31) >> unused << unused


def _home(grams: np.ndarray, homes: int) -> np.ndarray:
    """Which segment holds a fingerprint; in order of the fingerprints."""
    return ((grams >> np.uint64(32)) * np.uint64(homes) >> np.uint64(32)).astype(np.int64)


def _bits_at(grams: np.ndarray, level: int, probe: int, sizes: np.ndarray) -> np.ndarray:
    return mix(grams, 100 + level * PROBES + probe) % sizes


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(counts)).astype(np.int64) + 1


def _segment(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bloom filter bits, as bytes, of n-grams with their counts."""
    levels = _levels(counts)
    size = max(64, -(-int(levels.sum()) * BITS // 8) * 8)
    flags = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = grams[levels >= level]
        for probe in range(PROBES):
            flags[_bits_at(own, level, probe, np.uint64(size))] = True
    return np.packbits(flags, bitorder="little")


@dataclass
class CountFilter:
    """Bloom filter segments ``first`` to ``first + len(sizes) - 1`` of ``homes``, one after the other."""

    homes: int
    first: int
    bits: np.ndarray
    sizes: np.ndarray

    def holds(self, grams: np.ndarray) -> np.ndarray:
        own = _home(grams, self.homes) - self.first
        return (own >= 0) & (own < len(self.sizes))

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """About how often each n-gram of these segments was seen; 0 for most that were not."""
        home = _home(grams, self.homes) - self.first
        sizes = self.sizes[home]
        starts = (np.cumsum(self.sizes) - self.sizes)[home]
        level, alive, reached = 0, np.arange(len(grams)), np.zeros(len(grams), np.int64)
        while len(alive):
            level += 1
            for probe in range(PROBES):
                at = starts[alive] + _bits_at(grams[alive], level, probe, sizes[alive])
                alive = alive[(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            reached[alive] = level
        return np.where(reached > 1, 1.5 * 2.0 ** (reached - 1) - 0.5, reached)


@dataclass
class ModelPart:
    """What one pass over the texts looks up."""

    words: np.ndarray             # sorted fingerprints with exact counts
    word_counts: np.ndarray
    word_filter: CountFilter      # of all words
    pair_filter: CountFilter
    tokens: int                   # of all training texts
    distinct: int

    def add_to(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, their summed log10 counts, and the log10 probability, as far as known here."""
        tokens, before, begins = tokens_of(texts)
        own, place = np.unique(tokens, return_inverse=True)
        exact = np.zeros(len(own), np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
            exact = np.where(self.words[at] == own, self.word_counts[at], 0)
        logs = np.where(exact > 0, np.log10(exact + ADDED), 0.0)
        rough = self.word_filter.counts(own)
        plain = (rough + ADDED) / (self.tokens + ADDED * (self.distinct + 1))
        # The word before a token is the token before it in the column, or the end token.
        previous = np.empty_like(place)
        previous[1:], previous[:1] = place[:-1], np.searchsorted(own, _END)
        pairs = _pairs(tokens, before)
        held = np.flatnonzero(self.pair_filter.holds(pairs))
        after, behind = rough[place[held]], rough[previous[held]]
        together = np.minimum(self.pair_filter.counts(pairs[held]), np.minimum(after, behind))
        chance = np.zeros(len(tokens))
        share = np.where(behind > 0, PAIR_SHARE, 0.0)
        chance[held] = np.log10(share * together / np.maximum(behind, 1) + (1 - share) * plain[place[held]])
        return (np.diff(begins), *(np.add.reduceat(values, begins[:-1]) for values in
                                   ((exact > 0).astype(np.int64)[place], logs[place], chance)))


def _pack(grams: np.ndarray, size: int) -> bytes:
    """The highest ``size`` bytes of each fingerprint."""
    return np.ascontiguousarray(grams.view(np.uint8).reshape(-1, 8)[:, 8 - size:]).tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    wide = np.zeros((len(data) // size, 8), np.uint8)
    wide[:, 8 - size:] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return wide.view(np.uint64)[:, 0]


def count_tables(training: DataFrame, text: str = "text") -> DataFrame:
    """Counts of the training texts in segments: rows (pairs, home, grams, counts, bits, tokens, distinct).

    For words, ``grams`` and ``counts`` are the exact table. For pairs only
    the filter's ``bits`` are kept.
    """
    partitions = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    homes = 4 * partitions

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_TEXT):
            tokens, before, _ = tokens_of(batch.column(text))
            rows = []
            for is_pair, grams in ((False, tokens), (True, _pairs(tokens, before))):
                size = PAIR_BYTES if is_pair else 8
                grams, counts = np.unique(grams, return_counts=True)
                cuts = np.searchsorted(_home(grams, homes), np.arange(homes + 1))
                for home in np.flatnonzero(np.diff(cuts)):
                    own, times = grams[cuts[home]:cuts[home + 1]], counts[cuts[home]:cuts[home + 1]]
                    rows.append({"pairs": is_pair, "home": int(home), "once": _pack(own[times == 1], size),
                                 "more": _pack(own[times > 1], size), "times": times[times > 1].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("pairs", pa.bool_()), ("home", pa.int32()), ("once", pa.binary()), ("more", pa.binary()),
                ("times", pa.binary())]))

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield tuple(value.as_py() for value in row)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (is_pair, home), blocks in groupby(stored(batches), key=lambda row: row[:2]):
            blocks = [block[2:] for block in blocks]
            size = PAIR_BYTES if is_pair else 8
            once = [_unpack(block[0], size) for block in blocks]
            grams = np.concatenate([*once, *(_unpack(block[1], size) for block in blocks)])
            times = np.concatenate([np.ones(sum(map(len, once)), np.int64),
                                    *(np.frombuffer(block[2], np.int64) for block in blocks)])
            order = np.argsort(grams)
            grams, times = grams[order], times[order]
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            grams, counts = grams[first], np.add.reduceat(times, first)
            yield pa.RecordBatch.from_pylist([{
                "pairs": is_pair, "home": home, "grams": None if is_pair else grams.tobytes(),
                "counts": None if is_pair else counts.tobytes(), "bits": _segment(grams, counts).tobytes(),
                "tokens": 0 if is_pair else int(counts.sum()), "distinct": 0 if is_pair else len(grams)}],
                pa.schema([("pairs", pa.bool_()), ("home", pa.int32()), ("grams", pa.binary()),
                           ("counts", pa.binary()), ("bits", pa.binary()), ("tokens", pa.int64()),
                           ("distinct", pa.int64())]))

    sent = training.select(text).mapInArrow(gather, "pairs boolean, home int, once binary, more binary, times binary")
    return (sent.repartition(partitions, "pairs", "home").sortWithinPartitions("pairs", "home")
            .mapInArrow(merge, "pairs boolean, home int, grams binary, counts binary, bits binary, "
                               "tokens long, distinct long")
            .withColumn("homes", F.lit(homes)))


def _filter(rows: list, homes: int, first: int, last: int) -> CountFilter:
    """Segments ``first`` to ``last`` from table rows; one without n-grams answers no."""
    own = {row["home"]: np.frombuffer(row["bits"], np.uint8) for row in rows}
    segments = [own.get(home, np.zeros(8, np.uint8)) for home in range(first, last + 1)]
    return CountFilter(homes, first, np.concatenate(segments), np.array([8 * len(s) for s in segments], np.uint64))


def model_parts(tables: DataFrame) -> Iterator[tuple[ModelPart, bool]]:
    """The model in parts of at most about ``PART_BYTES``, each with whether more follow."""
    sizes = (tables.groupBy("home").agg(F.sum(F.length("bits") + F.coalesce(F.length("grams"), F.lit(0)) * 2)
                                        .alias("size")).orderBy("home").collect())
    totals = tables.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct"),
                        F.max("homes").alias("homes")).first()
    homes = totals["homes"] or 1
    ends, size = [], 0
    for row in sizes:
        if size and size + row["size"] > PART_BYTES:
            ends.append(row["home"] - 1)
            size = 0
        size += row["size"]
    words = _filter(list(tables.filter("not pairs").select("home", "bits").toLocalIterator()), homes, 0, homes - 1)
    first = 0
    for last in [*ends, homes - 1]:
        rows = sorted(tables.filter(F.col("home").between(first, last)).toLocalIterator(), key=lambda row: row["home"])
        own = [row for row in rows if not row["pairs"]]
        yield ModelPart(
            np.frombuffer(b"".join(row["grams"] for row in own), np.uint64),
            np.frombuffer(b"".join(row["counts"] for row in own), np.int64), words,
            _filter([row for row in rows if row["pairs"]], homes, first, last),
            totals["tokens"] or 0, totals["distinct"] or 0), last < homes - 1
        first = last + 1


def with_scores(docs: DataFrame, training: Column, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``carry`` columns (all by default) of every row with its language-model scores.

    The model learns from the rows for which ``training`` holds. Added are
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (by word pairs). Null and empty texts are one end token. Without
    training rows every token is unknown. Input columns that bear one of the
    new names are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    wanted = [c for c in (docs.columns if carry is None else carry) if c not in added]
    tables = staged(count_tables(docs.filter(training).select(text), text), "ngram-counts")
    known_logs = free_name(docs, "known_logs")
    sums = ["n_tokens", "n_known", known_logs, "score"]
    found = docs.select(*dict.fromkeys([*wanted, text]), F.lit(0).cast("long").alias("n_tokens"),
                        F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias(known_logs),
                        F.lit(0.0).alias("score"))
    for part, more in model_parts(tables):
        model = docs.sparkSession.sparkContext.broadcast(part)
        kept = list(dict.fromkeys([*wanted, text])) if more else wanted

        def rows(batches: Iterator[pa.RecordBatch], model=model, kept=kept) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                tokens, *more_sums = model.value.add_to(batch.column(text))
                before = [batch.column(name).to_numpy() for name in sums[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), pa.array(tokens),
                     *(pa.array(old + new) for old, new in zip(before, more_sums))], names=[*kept, *sums])

        found = found.mapInArrow(rows, found.select(*kept, *sums).schema)
        if more:      # a task then never holds two parts
            found = staged(found, "partial-scores")
        tokens, distinct = part.tokens, part.distinct
    unknown = F.col("n_tokens") - F.col("n_known")
    base = (F.col(known_logs) + unknown * F.log10(F.lit(ADDED))
            - F.col("n_tokens") * F.log10(F.lit(tokens + ADDED * (distinct + 1))))
    return found.select(*wanted, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                        base.alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, by a model that has not read the held-out tenth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return (with_scores(docs, ~held_out, carry=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
