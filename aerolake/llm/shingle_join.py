"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

A document's set holds its distinct shingles of ``width`` words; a shorter
text is one shingle. Documents link when their sets' intersection holds at
least ``percent`` per cent of their union. The join finds every such link
between different sets and returns the groups that links connect.

Candidates come from PartEnum signatures. Sets are put into size bands, and
a band fixes the greatest number ``k`` of shingles in which two linked sets
can differ. The shingle domain is cut into parts, and for small sets each
part into four again, of which every three form a subset. Linked sets agree
on at least one part (or subset) in full, so they share its signature. An
empty part says nothing; its documents are cut anew with another seed.

Equal sets are one class from the start. Signatures repeated within a task
are noted there and sent on once, so a large group of copies doesn't meet in
one task. Members of a shared signature are first compared with a few
centres, which joins large groups of near copies at little cost. Only where
a signature still holds several groups are its members compared with each
other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.arrow_words import mix, slices, word_fingerprints
from aerolake.llm.staging import free_name, staged
from aerolake.operators.identity import connected_components
from aerolake.sources.tables import read_table

SMALL_DIFFERENCE = 40     # up to this k, parts are cut into subsets and empty parts are cut anew
CENTRES = (1, 4)          # members of a signature that all others are compared with, by round
BLOCK = 500               # members of a signature that are compared with each other at a time
TABLE_CELLS = 1 << 22      # of members by shared shingles that are filled at a time
SIGNED_BYTES = 1 << 19    # of text whose signatures are computed at a time, so that scratch arrays stay small
LEAST_SLOTS = 256         # of a set's summary, by which most pairs are ruled out

_SPREAD = np.uint64(0x632BE59BD9B4E019)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text; empty without words."""
    words, begins = word_fingerprints(texts)
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for place in range(width):
        grams = mix(grams * _SPREAD + words[place:place + len(grams)], 2)
    sets = []
    for begin, end in zip(begins[:-1], begins[1:]):
        if end - begin >= width:
            own = grams[begin:end - width + 1]
        elif end > begin:
            own = np.zeros(1, np.uint64)
            for word in words[begin:end]:
                own = mix(own * _SPREAD + word, 3)
        else:
            own = grams[:0]
        sets.append(np.unique(own))
    return sets


def set_class(shingles: np.ndarray) -> int:
    """One number for the whole set, the same for equal sets."""
    return int(mix(np.array([mix(shingles, 4).sum(dtype=np.uint64)]), len(shingles)).view(np.int64)[0])


@lru_cache(100_000)
def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """(number, greatest size) of the bands in which a set of this size looks for partners."""
    band, top = 0, 1
    while top < size:
        band, top = band + 1, max(top + 1, (top + 1) * 100 // percent)
    return [(band, top), (band + 1, max(top + 1, (top + 1) * 100 // percent))]


def greatest_difference(top: int, percent: int) -> int:
    """In how many shingles two linked sets of at most ``top`` shingles can differ."""
    return 2 * top * (100 - percent) // (100 + percent)


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of non-empty sets and the place of the set that each belongs to: linked sets share at least one."""
    bands = np.array([size_bands(len(s), percent) for s in sets], np.int64).reshape(len(sets), 2, 2)
    found, places = [], []
    for number, top in ((bands[:, side, 0], bands[:, side, 1]) for side in (0, 1)):
        k = greatest_difference(top, percent)
        some = np.flatnonzero(k > 0)   # otherwise only equal sets link, and those are one class
        own, place = _part_signatures([sets[i] for i in some], k[some], mix(number[some].astype(np.uint64), 5), 0)
        found.append(own)
        places.append(some[place])
    return np.concatenate(found), np.concatenate(places)


def _part_signatures(sets: list[np.ndarray], k: np.ndarray, tags: np.ndarray,
                     seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and places of sets that differ from their partners in at most ``k`` shingles each."""
    if not sets:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    shingles = np.concatenate(sets)
    values, homes = mix(shingles, 6), mix(shingles, 7 + seed)
    small = k <= SMALL_DIFFERENCE
    # k differences leave some part of (k + 2) // 2 with at most one, which spares three of its quarters.
    # Differences that hit each of k + 1 parts exactly once don't occur, so there empty parts can go.
    parts = np.where(small, (k + 2) // 2, k + 1)
    begins = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = 4 * (begins[owner] + (homes % parts.astype(np.uint64)[owner]).astype(np.int64))
    slot += ((homes >> np.uint64(40)) % np.uint64(4)).astype(np.int64)
    sums = np.zeros(4 * int(parts.sum()), np.uint64)
    np.add.at(sums, slot, values)
    sums, counts = sums.reshape(-1, 4), np.bincount(slot, minlength=len(sums)).reshape(-1, 4)

    place = np.repeat(np.arange(len(sets)), parts)
    number = (np.arange(len(place)) - begins[place]).astype(np.uint64)
    total, members = sums.sum(axis=1, dtype=np.uint64), counts.sum(axis=1)
    whole = ~small[place] & (members > 0)
    found, places = [mix(total[whole] + mix(number[whole], 8) + tags[place[whole]])], [place[whole]]
    cut = np.flatnonzero(small[place])
    silent = np.zeros(len(sets), bool)
    for quarter in range(4):
        full = members[cut] > counts[cut, quarter]
        own = cut[full]
        found.append(mix(total[own] - sums[own, quarter] + mix(number[own] * np.uint64(4) + np.uint64(quarter), 8)
                         + tags[place[own]]))
        places.append(place[own])
        silent[place[cut[~full]]] = True
    # Two sets that agree on an empty subset are both cut anew, each once however many of its subsets are empty.
    again = np.flatnonzero(silent)
    fresh, of = _part_signatures([sets[i] for i in again], k[again], mix(tags[again], 9), seed + 1)
    found.append(fresh)
    places.append(again[of])
    return np.concatenate(found), np.concatenate(places)


def shingle_classes(docs: DataFrame, text: str, width: int, extra: list[str]) -> DataFrame:
    """``extra`` columns of every row with its number of shingles and its set's class (null without words)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = shingle_sets(batch.column(text), width)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in extra), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_class(s) if len(s) else None for s in sets], pa.int64())],
                names=[*extra, "n_shingles", "shingle_class"])

    chosen = docs.select(*dict.fromkeys([*extra, text]))
    schema = docs.select(*extra).schema.add("n_shingles", "long").add("shingle_class", "long")
    return chosen.mapInArrow(rows, schema)


def shared_signatures(docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """(signature, shingle_class) for the signatures that more than one class has."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    homes = 8 * partitions

    def shared(signature: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs in order without repeats; which stand first for their signature, and which have company."""
        order = np.lexsort((owner, signature))
        signature, owner = signature[order], owner[order]
        first = np.ones(len(signature), bool)
        first[1:] = signature[1:] != signature[:-1]
        fresh = first.copy()
        fresh[1:] |= owner[1:] != owner[:-1]
        signature, owner, first = signature[fresh], owner[fresh], first[fresh]
        company = ~first
        company[:-1] |= ~first[1:]
        return np.stack([signature, owner]), first, company

    def emit(pairs: np.ndarray, home: int | None) -> dict:
        return {"home": home, "signatures": pairs[0].tobytes(), "owners": pairs[1].tobytes()}

    schema = pa.schema([("home", pa.int32()), ("signatures", pa.binary()), ("owners", pa.binary())])

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found, owners = [], []
            for piece in slices(iter([batch]), text, SIGNED_BYTES):
                sets = {set_class(s): s for s in shingle_sets(piece.column(text), width) if len(s)}
                own, place = signatures(list(sets.values()), percent)
                found.append(own)
                owners.append(np.array(list(sets), np.int64).view(np.uint64)[place])
            pairs, first, company = shared(np.concatenate(found), np.concatenate(owners))
            rows = [emit(pairs[:, company], None)] if company.any() else []
            sent = pairs[:, first]
            home = (sent[0] >> np.uint64(33)) % np.uint64(homes)
            order = np.argsort(home, kind="stable")
            cuts = np.searchsorted(home[order], np.arange(homes + 1))
            for number in np.flatnonzero(np.diff(cuts)):
                rows.append(emit(sent[:, order[cuts[number]:cuts[number + 1]]], int(number)))
            yield pa.RecordBatch.from_pylist(rows, schema)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Signatures sent by several tasks, home after home; those noted within a task pass as they are."""
        now, sent = None, []
        for batch in batches:
            for home, signature, owner in zip(*(batch.column(name) for name in schema.names)):
                pairs = np.stack([np.frombuffer(c.as_buffer(), np.uint64) for c in (signature, owner)])
                if home.as_py() is None:
                    yield _pair_batch(pairs)
                    continue
                if home.as_py() != now:
                    yield from met(sent)
                    now, sent = home.as_py(), []
                sent.append(pairs)
        yield from met(sent)

    def met(sent: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if sent:
            pairs, _, company = shared(*np.concatenate(sent, axis=1))
            yield _pair_batch(pairs[:, company])

    blocks = docs.select(text).mapInArrow(by_task, "home int, signatures binary, owners binary")
    spread = F.coalesce("home", F.hash("signatures"))
    return (blocks.withColumn("task", spread).repartition(partitions, "task").drop("task").sortWithinPartitions("home")
            .mapInArrow(meet, "signature long, shingle_class long").distinct())


def _pair_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[0].view(np.int64)), pa.array(pairs[1].view(np.int64))],
                                      names=["signature", "shingle_class"])


def _stored_sets(docs: DataFrame, text: str, width: int) -> DataFrame:
    """(shingle_class, n_shingles, parities, shingles) of each row with words, the set as sorted fingerprints of 8 bytes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = {set_class(s): s for s in shingle_sets(batch.column(text), width) if len(s)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sets), pa.int64()), pa.array([len(s) for s in sets.values()], pa.int64()),
                 pa.array([parities(s) for s in sets.values()], pa.list_(pa.int64())),
                 pa.array([s.tobytes() for s in sets.values()], pa.binary())],
                names=["shingle_class", "n_shingles", "parities", "shingles"])

    return docs.select(text).mapInArrow(
        rows, "shingle_class long, n_shingles long, parities array<long>, shingles binary")


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of some slots, whether an odd number of shingles falls into it, as bits of 64-bit integers.

    There are about as many slots as shingles, always a power of two, so that
    the halves of a longer summary fold into a shorter one.
    """
    size = max(LEAST_SLOTS, 1 << (len(shingles) - 1).bit_length())
    slots = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def _folded(bits: Column, size: Column) -> Column:
    halves = F.zip_with(F.slice(bits, F.lit(1), size), F.slice(bits, size + 1, size), lambda a, b: a.bitwiseXOR(b))
    return F.when(F.size(bits) > size, halves).otherwise(bits)


def possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that their sets' parities don't rule out: each slot that differs takes a shingle that only one has."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("shingle_class").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                       F.col("parities").alias(f"bits_{side}")), side)
    # One fold is enough for sets of similar size; without a count only the sizes decide.
    shorter, longer = (pick(F.size("bits_a"), F.size("bits_b")) for pick in (F.least, F.greatest))
    bits = F.zip_with(_folded(F.col("bits_a"), shorter), _folded(F.col("bits_b"), shorter),
                      lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differing = F.when(longer <= 2 * shorter, F.aggregate(bits, F.lit(0).cast("long"), lambda total, one: total + one))
    apart = F.greatest(differing, F.abs(F.col("size_a") - F.col("size_b")))
    both = F.col("size_a") + F.col("size_b")
    return pairs.filter((100 + percent) * apart <= (100 - percent) * both).select("a", "b")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs of classes whose sets are similar enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = (np.frombuffer(c.as_buffer(), np.uint64) for c in (one, other))
                both = np.concatenate([one, other])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("shingle_class").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("shingle_class").alias("b"), F.col("shingles").alias("other"))
    return (possible_pairs(pairs, sets, percent).join(one, "a").join(other, "b")
            .select("a", "b", "one", "other").mapInArrow(keep, "a long, b long"))


def _centre_pairs(members: DataFrame, centres: int) -> DataFrame:
    """Pairs of members with the centres of their signature, unless they are in one cluster already."""
    own = F.struct("cluster", "shingle_class")
    centres = (members.groupBy("signature", F.pmod(F.hash("shingle_class"), F.lit(centres)).alias("spread"))
               .agg(F.min(own).alias("centre")).drop("spread"))
    return (members.join(centres, "signature")
             .filter(F.col("centre.cluster") != F.col("cluster"))
             .select(F.least("shingle_class", "centre.shingle_class").alias("a"),
                     F.greatest("shingle_class", "centre.shingle_class").alias("b")).distinct())


def _mixed(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with their present cluster, of the signatures that hold more than one cluster."""
    clusters = connected_components(links).withColumnRenamed("node", "shingle_class")
    now = staged(members.select("signature", "shingle_class").join(clusters, "shingle_class", "left")
                 .withColumn("cluster", F.coalesce("cluster", "shingle_class")), "clustered-signatures")
    groups = now.groupBy("signature").agg(
        F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.count(F.lit(1)).alias("members"),
        F.sum(F.xxhash64("shingle_class").cast("decimal(38,0)")).alias("who")).filter("low < high")
    # Signatures with the same members ask the same question.
    asked = groups.groupBy("who", "members").agg(F.min("signature").alias("signature")).drop("who")
    return now.join(asked, "signature")


def _links_within(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each set to the first one of its connected group, where that is another."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    order = order[times[shingle[order]] > 1]
    owner, column = owner[order], (np.cumsum(times > 1) - 1)[shingle[order]]
    common, columns = np.zeros((len(sets), len(sets)), np.float32), int((times > 1).sum())
    width = max(1, min(columns, TABLE_CELLS // len(sets)))
    for first in range(0, columns, width):      # some shared shingles at a time, for long texts
        own = slice(*np.searchsorted(column, [first, first + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[own], column[own] - first] = 1
        common += holds @ holds.T
    sizes = np.array([len(s) for s in sets], np.float32)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        fresh = np.where(linked, first[None, :], len(sets)).min(axis=1)
        if (fresh == first).all():
            break
        first = fresh
    others = np.flatnonzero(first != np.arange(len(sets)))
    return first[others], others


def _links_of_mixed(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links among the members of each signature, as a few that connect the same sets.

    Members meet in blocks of bounded size: a signature with more of them is
    cut into blocks, and each pair of blocks is compared on its own. First
    only the sets' summaries meet; whole sets follow where a member may link
    to another cluster.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64(F.lit("block"), "shingle_class"), F.col("blocks")).cast("int")
    spread = (members.withColumn("blocks", blocks).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("shingle_class", "cluster", F.struct("signature", F.least("mine", "other").alias("low"),
                                                F.greatest("mine", "other").alias("high")).alias("meeting")))

    def choose(table: pa.Table) -> pa.Table:
        sizes, clusters = (table.column(c).to_numpy() for c in ("n_shingles", "cluster"))
        bits = [stored.values.to_numpy() for stored in table.column("parities")]
        shortest = min(map(len, bits))      # members of a signature are of similar size
        bits = np.stack([np.bitwise_xor.reduce(own.reshape(-1, shortest)) for own in bits])
        apart = np.abs(sizes[:, None] - sizes)
        differing = np.zeros_like(apart)
        for word in bits.T:
            differing += np.bitwise_count((word[:, None] ^ word).view(np.uint64))
        possible = (100 + percent) * np.maximum(apart, differing) <= (100 - percent) * (sizes[:, None] + sizes)
        return table.select(["shingle_class", "meeting"]).filter(
            pa.array((possible & (clusters[:, None] != clusters)).any(axis=1)))

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("shingle_class").to_numpy()
        one, other = _links_within([np.frombuffer(stored.as_buffer(), np.uint64) for stored in table.column("shingles")],
                                   percent)
        return pa.table({"a": names[one], "b": names[other]})

    summaries = sets.select("shingle_class", "n_shingles", "parities")
    chosen = (spread.join(summaries, "shingle_class").groupBy("meeting")
              .applyInArrow(choose, spread.select("shingle_class", "meeting").schema))
    return (chosen.join(sets.select("shingle_class", "shingles"), "shingle_class").groupBy("meeting")
            .applyInArrow(compare, "a long, b long").distinct())


def class_clusters(docs: DataFrame, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(shingle_class, cluster) of the classes that link to another one."""
    members = staged(shared_signatures(docs, text, width, percent), "signatures")
    # Stored, it has a known size: where Spark can broadcast it, the sets that nobody asks for aren't shuffled.
    wanted = staged(members.select("shingle_class").distinct(), "candidate-classes")
    sets = staged(_stored_sets(docs, text, width).join(wanted, "shingle_class", "left_semi")
                  .dropDuplicates(["shingle_class"]), "shingle-sets")
    open_members, links = members.withColumn("cluster", F.col("shingle_class")), None
    for centres in CENTRES:
        found = staged(linked_pairs(_centre_pairs(open_members, centres), sets, percent), "links")
        links = found if links is None else links.unionByName(found)
        open_members = staged(_mixed(members, links), "open-signatures")
    links = links.unionByName(staged(_links_of_mixed(open_members, sets, percent), "links"))
    return connected_components(links).select(F.col("node").alias("shingle_class"), "cluster")


def with_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and ``extra`` of every row with ``n_shingles``, ``shingle_class``, ``group_class`` and ``group_id``.

    ``group_id`` is the smallest key in the row's group and ``group_class``
    the class of its group's sets. A row without words has an empty set, no
    classes, and its own key as ``group_id``. Repeated rows are equal sets;
    a group whose keys are all null has a null ``group_id``.
    """
    rows = staged(shingle_classes(docs, text, width, list(dict.fromkeys([key, *extra]))), "shingle-classes")
    clusters = class_clusters(docs, text, width, percent)
    classes = (rows.filter("shingle_class is not null").groupBy("shingle_class").agg(F.min(key).alias("_first"))
               .join(clusters, "shingle_class", "left")
               .withColumn("group_class", F.coalesce("cluster", "shingle_class")).drop("cluster"))
    groups = classes.groupBy("group_class").agg(F.min("_first").alias("group_id"))
    known = classes.select("shingle_class", "group_class").join(groups, "group_class")
    return (rows.join(known, "shingle_class", "left")
            .withColumn("group_id", F.when(F.col("shingle_class").isNull(), F.col(key)).otherwise(F.col("group_id"))))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                        percent: int = 80) -> DataFrame:
    """One row of each group of near copies, with all its columns: the one with the smallest key.

    Rows without words are nobody's copies, and all stay.
    """
    mark = free_name(docs, "text_hash")
    marked = docs.withColumn(mark, F.xxhash64(text))
    rows = (with_groups(marked, key, text, width, percent, extra=(mark,)).filter("group_class is not null")
            .select("group_class", F.struct(F.col(key).alias("key"), F.col(mark).alias("text")).alias("copy")))
    first = rows.groupBy("group_class").agg(F.min("copy").alias("copy"))
    chosen = staged(rows.join(first, ["group_class", "copy"]).groupBy("group_class", "copy")
                    .agg(F.count(F.lit(1)).alias("times")).select("copy", "times"), "first-copies")
    has_words = F.rlike(text, F.lit(r"[^\x20\x09-\x0D]"))
    kept = marked.filter(has_words).join(chosen, marked[key].eqNullSafe(chosen["copy.key"])
                                         & (marked[mark] == chosen["copy.text"]))
    own = [marked[c] for c in docs.columns]
    single = kept.filter(chosen["times"] == 1).select(*own)
    repeated = kept.filter(chosen["times"] > 1).select(*own).dropDuplicates([key, text])
    return single.unionByName(repeated).unionByName(docs.filter(~F.coalesce(has_words, F.lit(False))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of three-word shingles, and the smallest id among those linked to it at 90 %."""
    return (with_groups(read_table(spark, folder, "documents", ["doc_id", "text"]), width=3, percent=90)
            .select("doc_id", "n_shingles", F.col("group_id").alias("component_id")))
