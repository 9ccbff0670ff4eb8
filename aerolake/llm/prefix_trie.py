"""The trie of all conversation prefixes, and what reusing shared prefixes would save in each part of it.

Building the trie turn by turn would take as many steps as the longest
conversation has turns. Instead, all conversations are cut at half the
greatest depth and every cut prefix gets a name. The upper halves make one
trie, the lower halves one trie below each cut prefix, and all of these are
half as deep; they are cut next, all at once, until single turns are left.
After about log2(depth) steps every prefix has its name. What a whole
subtree adds up to is found on the way back: the totals of the lower tries
are grafted onto the cut prefixes they hang from and onto the turns above.

No step holds a conversation or a trie in one row: long conversations are
rows of blocks, and names are XORs of turn hashes, which combine in any
order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.mixing import word_count
from aerolake.llm.staging import staged

PIECE = 1024                  # turns of a conversation that meet a grafted total in one group
ORDER_LETTERS = 64            # of role and text that order turns with equal numbers

_NAME = ["name", "check"]     # 128 bits that stand for a prefix or a run of turns
_NODE = ["depth", *_NAME]
_PARENT = ["parent_name", "parent_check"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, step, words, name, check): every conversation's turns from step 0, by what they say.

    Turns go by number, null first, then by role and text as far as
    ``ORDER_LETTERS`` go, so that ties and repeated rows have a fixed order.
    Null roles and texts are empty. Turns without a conversation id are left
    out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "start", "name"]
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.substring(role, 1, ORDER_LETTERS).alias("role"),
        F.substring(text, 1, ORDER_LETTERS).alias("start"), word_count(text).alias("words"),
        F.xxhash64(role, text).alias("name"), F.xxhash64(F.lit("check"), text, role).alias("check"))
    # A conversation may fill many tasks. Each numbers its own part, which starts where the parts before it end.
    rows = staged(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered-turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("turns"))
             .select("conv_id", "part", F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("before")))
    own = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order[1:]))
    return (rows.withColumn("own", own).join(parts, ["conv_id", "part"])
            .select("conv_id", (F.col("before") + F.col("own") - 1).alias("step"), "words", *_NAME))


def _starts(blocks: DataFrame, depth: int) -> DataFrame:
    """(conv_id, block, name, check): the prefix before each block, with at most ``depth`` blocks in a conversation.

    Tries of two blocks are named first, from the whole depth down. In each,
    the upper half starts where the trie does and the lower half at the cut.
    """
    if depth <= 1:
        return blocks.select("conv_id", "block", *(F.lit(0).cast("long").alias(c) for c in _NAME))
    is_upper = F.col("block") % 2 == 0
    pairs = staged(blocks.groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
        *(F.bit_xor(c).alias(c) for c in _NAME), F.max(~is_upper).alias("is_cut"),
        *(F.bit_xor(F.when(is_upper, F.col(c))).alias(f"upper_{c}") for c in _NAME)), "turn-blocks")
    tries = _starts(pairs, (depth + 1) // 2).withColumnsRenamed({c: f"start_{c}" for c in _NAME})
    upper = F.struct((2 * F.col("block")).alias("block"), *(F.col(f"start_{c}").alias(c) for c in _NAME))
    lower = F.struct((2 * F.col("block") + 1).alias("block"),
                     *(F.col(f"start_{c}").bitwiseXOR(F.col(f"upper_{c}")).alias(c) for c in _NAME))
    halves = F.when(F.col("is_cut"), F.array(upper, lower)).otherwise(F.array(upper))
    return staged(tries.join(pairs, ["conv_id", "block"]).select("conv_id", F.explode(halves).alias("half"))
                  .select("conv_id", "half.*"), "trie-starts")


def named_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, words, name, check, parent_name, parent_check): every prefix of every conversation.

    ``turns`` are numbered. Equal prefixes have equal names; the empty one is named 0.
    """
    turns = staged(turns.select("conv_id", F.col("step").alias("block"), "words",
                                F.xxhash64("step", *_NAME).alias("name"),
                                F.xxhash64(*reversed(_NAME), "step").alias("check")), "turns")
    depth = (turns.agg(F.max("block")).first()[0] or 0) + 1
    starts = _starts(turns, depth).withColumnsRenamed(dict(zip(_NAME, _PARENT)))
    whole = (F.col(c).bitwiseXOR(F.col(parent)).alias(c) for c, parent in zip(_NAME, _PARENT))
    return (turns.join(starts, ["conv_id", "block"])
            .select("conv_id", (F.col("block") + 1).alias("depth"), "words", *whole, *_PARENT))


def _grafted(nodes: DataFrame, paths: DataFrame, depth: int) -> DataFrame:
    """(depth, name, check, n_leaves, saved_tokens): for every node the sums over its subtree."""
    sums = ["n_leaves", "saved_tokens"]
    totals = nodes.select(*_NODE, *_PARENT, "conv_id", *sums)
    paths = paths.withColumn("piece", F.floor((F.col("depth") - 1) / PIECE))
    height = 1
    while height < depth:
        # Each trie of twice the height consists of an upper trie and the lower ones that hang from its deepest turns.
        # Any conversation through a lower trie leads up to the turns it hangs from.
        lower = (totals.filter((F.col("depth") - 1) % (2 * height) == height).groupBy("depth", *_PARENT)
                 .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums))
                 .select("conv_id", (F.col("depth") - 1).alias("cut"), *sums))
        pieces = F.sequence(F.floor((F.col("cut") - height) / PIECE), F.floor((F.col("cut") - 1) / PIECE))
        added = (lower.withColumn("piece", F.explode(pieces)).join(paths, ["conv_id", "piece"])
                 .filter((F.col("depth") <= F.col("cut")) & (F.col("depth") > F.col("cut") - height))
                 .groupBy(*_NODE, *_PARENT).agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums)))
        totals = totals.unionByName(staged(added, "grafted-totals"))
        height *= 2
    return totals.groupBy(*_NODE).agg(*(F.sum(c).alias(c) for c in sums))


def _end_digests(ends: DataFrame) -> DataFrame:
    """(depth, name, check, ends_sha256) from the conversations that end at each node.

    The ids are sorted and written out by all tasks; only the finished text
    of a node passes through one task, piece by piece.
    """
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, int]]:
        keys = list(zip(*(batch.column(c).to_pylist() for c in _NODE)))
        begin = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[begin]:
                yield keys[begin], begin, end
                begin = end

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            rows = [(*key, ids[begin], ",".join(map(str, ids[begin:end]))) for key, begin, end in runs(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*_NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, hashed = None, None

        for batch in batches:
            done = []
            texts = batch.column("ids").to_pylist()
            for key, begin, end in runs(batch):
                if key == open_key:
                    hashed.update(b",")
                else:
                    if hashed is not None:
                        done.append((*open_key, hashed.hexdigest()))
                    open_key, hashed = key, hashlib.sha256()
                hashed.update(",".join(texts[begin:end]).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*_NODE, "ends_sha256"])
        if hashed is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*open_key, hashed.hexdigest())],
                                             names=[*_NODE, "ends_sha256"])

    key = "depth long, name long, check long"
    written = (ends.repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id")
               .select(*_NODE, "conv_id").mapInArrow(write, f"{key}, first long, ids string"))
    return (written.repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
            .mapInArrow(digest, f"{key}, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, from ``numbered_turns``.

    ``conv_id`` is the smallest id among the node's members, the
    conversations that start with the prefix; together with ``depth`` it
    names the node. ``parent_conv_id`` is the parent's, null for the empty
    prefix. ``n_convs`` counts members and ``n_children`` the prefixes that
    are one turn longer. Over the node and all below it, ``n_leaves`` counts
    the prefixes that no conversation continues, and ``saved_tokens`` sums
    the words of each last turn for all members but one. ``ends_sha256`` is
    the digest of the ids that end here, in order and joined by commas.

    ``conversations`` has the ids (``conv_id``) of all conversations where
    some have no turns. Without any conversation there is no row.
    """
    paths = staged(named_prefixes(turns), "prefixes")
    depth = paths.agg(F.max("depth")).first()[0] or 0
    nodes = paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        *(F.max(c).alias(c) for c in _PARENT))
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("last"))
    if conversations is not None:
        last = conversations.select("conv_id").distinct().join(last, "conv_id", "left")
    ends = staged(last.select("conv_id", *(F.coalesce(f"last.{c}", F.lit(0).cast("long")).alias(c) for c in _NODE)),
                  "last-turns")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
            .select(*(F.lit(0).cast("long").alias(c) for c in _NODE), "conv_id", "n_convs",
                    F.lit(0).cast("long").alias("words"), *(F.lit(None).cast("long").alias(c) for c in _PARENT)))
    nodes = staged(nodes.unionByName(root), "trie-nodes")
    children = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *_PARENT)
                .agg(F.count(F.lit(1)).alias("n_children")).withColumnsRenamed(dict(zip(_PARENT, _NAME))))
    nodes = staged(nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")
    below = _grafted(nodes.filter("depth > 0"), paths, depth)
    top = (below.filter("depth = 1").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
           .select(*(F.lit(0).cast("long").alias(c) for c in _NODE), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                   F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("parent_name"),
                           F.col("check").alias("parent_check"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(below.unionByName(top), _NODE)
            .join(_end_digests(ends), _NODE, "left").join(parents, ["depth", *_PARENT], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
