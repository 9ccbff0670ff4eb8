"""Which tokens of one tokenizer stand for which tokens of another, text by text and over a whole corpus.

Both tokenizers cut the same bytes, so every byte range between two
neighbouring cuts of either is one link between a token of the first and one
of the second. Where both cut, a group of tokens ends.

Most links join tokens with the same bytes. An array gives the second
tokenizer's id for each id of the first, and these links are counted in
arrays as long as the vocabulary. Only the other, irregular pairs are
shuffled to be counted. To look the counts up again, the most frequent pairs
go to all tasks as one table of bounded size, and rows with rarer pairs are
joined; no such pair is common enough to fill a task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.llm.arrow_words import slices
from aerolake.llm.staging import staged
from aerolake.sources.tables import read_table

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# How the first tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_TEXT = 1 << 19          # text that is tokenized at a time
FREQUENT_PAIRS = 1 << 20      # irregular pairs whose counts are sent to all tasks, at most

_SPACE_MARK = "▁"     # stands for a space inside the second vocabulary
ADDED = ["n_a", "n_b", "n_groups", "n_links", "groups"]
_LINKS = ["same", "same_times", "pairs", "pair_times"]


@dataclass
class TokenizerPair:
    """A byte-level BPE vocabulary (tokens with their ranks) and a sentencepiece model, loaded where they are used."""

    first_ranks: bytes
    second_model: bytes

    def __getstate__(self):
        return {"first_ranks": self.first_ranks, "second_model": self.second_model}

    @cached_property
    def first_bytes(self) -> list[bytes]:
        ranked = sorted((int(rank), base64.b64decode(word)) for word, rank in
                        (line.split() for line in self.first_ranks.splitlines()))
        return [word for _, word in ranked]

    @cached_property
    def first(self):
        from tiktoken import Encoding
        return Encoding("first", pat_str=SPLIT, mergeable_ranks={word: i for i, word in enumerate(self.first_bytes)},
                        special_tokens={})

    @cached_property
    def second(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=self.second_model)

    @cached_property
    def second_bytes(self) -> list[bytes]:
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode()
                for i, piece in enumerate(pieces)]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(word) for word in words], np.int64) for words in (self.first_bytes, self.second_bytes))

    @cached_property
    def same_id(self) -> np.ndarray:
        """For each first id the last second id with the same bytes, or -1: single bytes have earlier ids of their own."""
        by_bytes = {word: i for i, word in enumerate(self.second_bytes)}
        return np.array([by_bytes.get(word, -1) for word in self.first_bytes], np.int64)

    @cached_property
    def written(self) -> np.ndarray:
        """Ids as text with what may follow them: first ids with , and |, then second ids with , and ; and nothing."""
        first, second = range(len(self.first_bytes)), range(len(self.second_bytes))
        return np.array([*(f"{i}," for i in first), *(f"{i}|" for i in first), *(f"{i}," for i in second),
                         *(f"{i};" for i in second), *(str(i) for i in second)], object)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for each text with a space before it; none where either doesn't give its bytes back."""
        ones = [self.first.encode_ordinary(f" {text or ''}") for text in texts]
        others = self.second.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            if text:
                whole = f" {text}".encode()
                if (b"".join(map(self.first_bytes.__getitem__, ones[i])) == whole
                        and b"".join(map(self.second_bytes.__getitem__, others[i])) == whole):
                    continue
            ones[i], others[i] = [], []
        return ones, others


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(ids) for ids in lists], np.int64)
    return np.fromiter((i for ids in lists for i in ids), np.int64, int(sizes.sum())), sizes


def _by_text(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def align(texts: list[str | None], pair: TokenizerPair) -> list[pa.Array]:
    """Columns ``ADDED`` and ``_LINKS`` of the texts."""
    (one, one_sizes), (other, other_sizes) = map(_joined, pair.encode(texts))
    one_ends, other_ends = np.cumsum(pair.lengths[0][one]), np.cumsum(pair.lengths[1][other])
    one_text, other_text = (np.repeat(np.arange(len(texts)), sizes) for sizes in (one_sizes, other_sizes))

    # Groups end where both cut. Written out, a group's first ids come before its second ones.
    cuts = np.intersect1d(one_ends, other_ends, assume_unique=True)
    one_group, other_group = np.searchsorted(cuts, one_ends), np.searchsorted(cuts, other_ends)
    ones_until = np.searchsorted(one_group, np.arange(len(cuts)), "right")
    others_before = np.searchsorted(other_group, np.arange(len(cuts)))
    text_of_cut = one_text[ones_until - 1]
    last_one, last_other = np.isin(one_ends, cuts), np.isin(other_ends, cuts)
    ends_text = np.zeros(len(other), bool)
    ends_text[np.cumsum(other_sizes)[other_sizes > 0] - 1] = True
    order = np.empty(len(one) + len(other), np.int64)
    order[np.arange(len(one)) + others_before[one_group]] = one + last_one * len(pair.first_bytes)
    order[np.arange(len(other)) + ones_until[other_group]] = (
        2 * len(pair.first_bytes) + other + (last_other.astype(np.int64) + ends_text) * len(pair.second_bytes))
    words = pair.written[order].tolist()
    ends = np.cumsum(one_sizes + other_sizes)
    groups = ["".join(words[start:end]) for start, end in zip(ends - one_sizes - other_sizes, ends)]

    # One link for each range between neighbouring cuts of either.
    links = np.union1d(one_ends, other_ends)
    place = np.searchsorted(one_ends, links)
    a, b, text = one[place], other[np.searchsorted(other_ends, links)], one_text[place]
    size = len(pair.first_bytes) * len(pair.second_bytes)
    found, times = np.unique(text * size + a * len(pair.second_bytes) + b, return_counts=True)
    text_of, found = found // size, found % size
    first_id = found // len(pair.second_bytes)
    same = pair.same_id[first_id] == found % len(pair.second_bytes)
    bounds = np.arange(len(texts) + 1)
    of_same, of_others = (np.searchsorted(text_of[mask], bounds) for mask in (same, ~same))
    return [pa.array(one_sizes), pa.array(other_sizes), pa.array(np.bincount(text_of_cut, minlength=len(texts))),
            pa.array(np.bincount(text, minlength=len(texts))), pa.array(groups, pa.string()),
            _by_text(first_id[same], of_same, pa.int32()), _by_text(times[same], of_same, pa.int32()),
            _by_text(found[~same], of_others, pa.int64()), _by_text(times[~same], of_others, pa.int32())]


def with_alignment(docs: DataFrame, pair: TokenizerPair, text: str = "text",
                   carry: list[str] | None = None) -> DataFrame:
    """``carry`` columns (all by default) of every row with the alignment of its text's tokens.

    Added are ``n_a`` and ``n_b`` (tokens of either), ``n_groups``,
    ``n_links``, ``groups`` (``a1,a2|b1;a3|b2`` with the ids in order) and the
    row's distinct links with how often they occur: ``same`` (first ids
    linked to the token with the same bytes) and ``pairs`` (first id times
    the second vocabulary's size, plus second id). Null and empty texts, and
    texts that a tokenizer changes, have no tokens. Repeated rows are aligned
    each. Input columns that bear one of the new names are replaced.
    """
    new = [*ADDED, *_LINKS]
    wanted = [c for c in (docs.columns if carry is None else carry) if c not in new]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_TEXT):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in wanted),
                                              *align(batch.column(text).to_pylist(), pair)], names=[*wanted, *new])

    added = StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, same array<int>, "
                               "same_times array<int>, pairs array<long>, pair_times array<int>")
    return (docs.select(*dict.fromkeys([*wanted, text]))
            .mapInArrow(rows, StructType([*docs.select(*wanted).schema, *added])))


def same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """For each first id, how many rows link it to the token with the same bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "rows"])

    found = (aligned.select("same").mapInArrow(count, "id long, rows long")
             .groupBy("id").agg(F.sum("rows").alias("rows")).toArrow())
    counts = np.zeros(size, np.int64)
    counts[found.column("id").to_numpy()] = found.column("rows").to_numpy()
    return counts


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, rows): in how many rows each irregular pair is linked."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("rows"))


def with_link_counts(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Rows of ``with_alignment`` without their single links, plus what the whole table says about them.

    A pair's count is the number of rows in which it is linked. Added are
    ``n_best`` (links whose count is the highest of their first id, ties
    included) and ``count_sum`` (of the counts of all links), which are 0
    without links. Other columns stay, but for those that bear these names.
    """
    wanted = [c for c in aligned.columns if c not in [*_LINKS, "n_best", "count_sum"]]
    aligned = staged(aligned.select(F.struct(*wanted).alias("input"), *_LINKS)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    width = len(pair.second_bytes)
    counts = staged(pair_counts(aligned), "token-pairs")
    same = same_counts(aligned, len(pair.first_bytes))
    best = same.copy()
    highest = counts.groupBy(F.expr(f"pair div {width}").alias("id")).agg(F.max("rows").alias("rows")).toArrow()
    ids = highest.column("id").to_numpy()
    best[ids] = np.maximum(best[ids], highest.column("rows").to_numpy())
    # Of all occurrences, at most one in FREQUENT_PAIRS parts can belong to a pair that isn't sent to all tasks.
    total = counts.agg(F.sum("rows")).first()[0] or 0
    limit = total // FREQUENT_PAIRS + 1
    frequent = counts.filter(F.col("rows") >= limit).orderBy("pair").toArrow()
    spark = aligned.sparkSession
    tables = spark.sparkContext.broadcast(
        (same, best, frequent.column("pair").to_numpy(), frequent.column("rows").to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, known, known_rows = tables.value
        for batch in batches:
            row, ids, times, pairs, pair_times = (batch.column(i) for i in range(5))
            n_best, count_sum = np.zeros((2, len(row)), np.int64)

            def add(lists, mask, counts, firsts, times):
                place = np.repeat(np.arange(len(row)), lists.value_lengths().to_numpy())[mask]
                np.add.at(count_sum, place, times * counts)
                np.add.at(n_best, place, times * (counts == best[firsts]))

            ids_of = ids.flatten().to_numpy()
            add(ids, slice(None), same[ids_of], ids_of, times.flatten().to_numpy().astype(np.int64))
            pairs_of, times_of = pairs.flatten().to_numpy(), pair_times.flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(known, pairs_of), max(len(known) - 1, 0))
            found = known[at] == pairs_of if len(known) else np.zeros(len(pairs_of), bool)
            add(pairs, found, known_rows[at[found]], pairs_of[found] // width, times_of[found])
            bounds = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
            rest = np.concatenate([[0], np.cumsum(~found)])[bounds]
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(n_best), pa.array(count_sum), _by_text(pairs_of[~found], rest, pa.int64()),
                 _by_text(times_of[~found], rest, pa.int64())], names=["row", "n_best", "count_sum", "pairs", "times"])

    sums = staged(aligned.select("row", *_LINKS).mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "frequent-links")
    top = F.broadcast(spark.createDataFrame(pa.table({"id": np.arange(len(best)), "best": best})))
    rare = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(counts.filter(F.col("rows") < limit), "pair")
            .join(top, F.expr(f"pair div {width}") == F.col("id"))
            .select("row", F.when(F.col("rows") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("rows")).alias("count_sum")))
    whole = (sums.select("row", "n_best", "count_sum").unionByName(rare)
             .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(whole, "row").select("input.*", "n_best", "count_sum")


def load_tokenizers(folder: str) -> TokenizerPair:
    """The two tokenizers of a folder that the Spark driver can read; they are sent along with the tasks."""
    with open(os.path.join(folder, FIRST_FILE), "rb") as first, \
            open(os.path.join(folder, SECOND_FILE), "rb") as second:
        return TokenizerPair(first.read(), second.read())


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """For every document how its tokens of two vocabularies match, and how usual these matches are in all documents."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    pair = load_tokenizers(tokenizers or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = with_alignment(docs, pair, carry=["doc_id"]).withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(aligned, pair).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                  "groups_sha256")
