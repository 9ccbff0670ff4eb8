"""Benchmark passages inside documents, found also when a few characters differ.

Texts and items are compared as lower-case words with single spaces. An
item may differ by ``k`` edits, a share of its length. Cut into ``k + 1``
pieces, at least one piece of it then stands unchanged in the document. One
automaton finds all pieces of all items in one pass over a text, and Myers'
bit-parallel edit distance checks the places found. Items too short for an
edit are found as whole words only.

The items are the stated set; documents stay where they are and never meet
each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.arrow_words import slices
from aerolake.sources.tables import read_table

EDIT_SHARE = 0.05             # edits allowed per character of an item
BLOCK_CHARS = 4_000_000       # of items looked for in one pass over the documents

_BREAK = re.compile(r"[\W_]+")


def plain_text(text: str | None) -> str:
    return _BREAK.sub(" ", (text or "").lower()).strip()


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """(edits, end) of the substring of ``text`` that is closest to ``pattern``; the first of equals."""
    size = len(pattern)
    places: dict[str, int] = {}
    for at, letter in enumerate(pattern):
        places[letter] = places.get(letter, 0) | 1 << at
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, edits = full, 0, size
    best = (size, 0)
    for at, letter in enumerate(text, 1):
        equal = places.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal
        if edits < best[0]:
            best = (edits, at)
    return best


class PassageFinder:
    """Looks for benchmark items, given as (id, plain text), in plain texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self._items = [(name, text, int(len(text) * edit_share)) for name, text in items]
        self._pieces = ahocorasick.Automaton()
        homes: dict[str, list[tuple[int, int]]] = {}
        for number, (name, text, budget) in enumerate(self._items):
            if not budget:
                text = f" {text} "
                self._items[number] = (name, text, budget)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                homes.setdefault(text[begin:end], []).append((number, begin))
        for piece, own in homes.items():
            self._pieces.add_word(piece, (len(piece), own))
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, edits) of each item that the text holds, with its fewest edits."""
        text = f" {text} "
        found: dict[int, int] = {}
        checked: dict[int, int] = {}      # up to where a text was searched for an item
        for last, (length, homes) in self._pieces.iter(text):
            for number, offset in homes:
                begin = last + 1 - length - offset
                if found.get(number) == 0 or begin <= checked.get(number, -1):
                    continue
                name, item, budget = self._items[number]
                low, high = max(0, begin - budget), begin + len(item) + budget
                edits, _ = best_match(item, text[low:high])
                if edits <= budget:
                    found[number] = min(edits, found.get(number, edits))
                    checked[number] = begin
        return sorted((self._items[number][0], edits) for number, edits in found.items())


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[list, str]]]:
    """The benchmark's items as (ids, plain text) in blocks of bounded size; equal texts once, with all their ids."""
    rows = (benchmark.filter(F.col(text).isNotNull()).groupBy(text).agg(F.collect_set(item).alias("_items"))
            .select("_items", text))
    block, size = [], 0
    for names, content in rows.toLocalIterator():
        content = plain_text(content)
        if not content:
            continue
        if size + len(content) > BLOCK_CHARS and block:
            yield block
            block, size = [], 0
        block.append((sorted(names) or [None], content))
        size += len(content)
    if block:
        yield block


def passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", carry: list[str] | None = None,
             item: str = "item_id", item_text: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """``carry`` columns (all by default) of each row once per item it holds, with ``item_id`` and ``edits``.

    Null and empty texts hold nothing, items without a letter or digit aren't
    looked for, and without items the result is
    empty. Repeated rows are each reported. Input columns named ``item_id``
    or ``edits`` are replaced. Larger benchmarks take several passes.
    """
    wanted = [c for c in (docs.columns if carry is None else carry) if c not in ("item_id", "edits")]
    kind = benchmark.schema[item].dataType
    schema = docs.select(*wanted).schema.add("item_id", kind).add("edits", "integer")

    def one_pass(items: list[tuple[list, str]]) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(items, edit_share)
            for batch in slices(batches, text):
                found = [(row, name, edits) for row, content in enumerate(batch.column(text).to_pylist())
                         for names, edits in finder.find(plain_text(content)) for name in names]
                if found:
                    at, names, edits = zip(*found)
                    own = batch.select(wanted).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(names), pa.array(edits, pa.int32())],
                                                     names=[*wanted, "item_id", "edits"])

        return docs.select(*dict.fromkeys([*wanted, text])).mapInArrow(rows, schema)

    found = None
    for items in item_blocks(benchmark, item, item_text):
        found = one_pass(items) if found is None else found.unionByName(one_pass(items))
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark item, with all their columns."""
    blocks = list(item_blocks(benchmark, "item_id", "text"))

    def keeping(items: list[tuple[list, str]]):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(items)
            for batch in slices(batches, text):
                clean = [not finder.find(plain_text(content)) for content in batch.column(text).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return rows

    for items in blocks:
        docs = docs.mapInArrow(keeping(items), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item that a document holds."""
    return passages(read_table(spark, folder, "documents", ["doc_id", "text"]),
                    read_table(spark, folder, "benchmark"), carry=["doc_id"])
