"""Exact search for the vectors with the greatest inner products with each of many queries.

Vectors are read in order of length, longest first, and each run of them is
one bucket. What a query's k-th best product so far demands of a bucket is a
cosine: that product divided by the query's length and the bucket's greatest.
Above 1, nothing in the bucket can matter. Where it is high, a vector must
point almost where the query points, so its value along the query's strongest
coordinate rules most vectors out. Where it is low, only length can rule a
vector out. What is left is multiplied in full.

Queries meet the vectors in blocks: each task holds one block of queries and
reads one share of the vectors. Before that, all queries meet a fixed number
of the longest vectors. What they find there already rules out short vectors,
which aren't sent to the block at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.staging import staged
from aerolake.sources.tables import read_table

FIRST_MET = 4096              # longest vectors that all queries meet first
QUERY_BLOCK = 8192            # queries that a task holds, about
SHARE = 8192                  # vectors that meet one block in one task, about
BUCKET = 2048                 # vectors in a bucket, at most
SCORES = 1 << 20              # products computed at a time
COORDINATE_COSINE = 0.7       # from this demand on, a bucket is searched by coordinate
SLACK = 1e-9                  # for rounding, so that it rules no vector out

_NO_ID = np.iinfo(np.int64).max


def _matrix(vectors: pa.Array, width: int = 1) -> np.ndarray:
    """Vectors as rows of at least ``width`` values; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    width = max(width, int(sizes.max(initial=0)))
    if (sizes == width).all():
        return flat.reshape(-1, width)
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = flat
    return found


class BestProducts:
    """The ``k`` best products of each query with the vectors met so far.

    ``floors`` are products below which a query needs none.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray | None = None):
        self.ids, self.queries = ids, queries
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), _NO_ID)
        self.floors = np.full(len(ids), -np.inf) if floors is None else floors
        self.lengths = np.linalg.norm(queries, axis=1)
        self.strongest = np.abs(queries).argmax(axis=1)
        along = queries[np.arange(len(ids)), self.strongest] / np.where(self.lengths > 0, self.lengths, 1)
        self.angles = np.arccos(np.clip(along, -1, 1))

    def least(self) -> np.ndarray:
        """The product that each query's next find must reach."""
        return np.maximum(self.scores[:, -1], self.floors)

    def least_lengths(self) -> np.ndarray:
        """How long a vector must be for each query, if it points exactly where the query does."""
        least = np.maximum(self.least(), 0)
        return np.divide(least, self.lengths, out=np.where(least > 0, np.inf, 0.0), where=self.lengths > 0) * (1 - SLACK)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in one bucket of vectors of similar length."""
        width = self.queries.shape[1]
        vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
        lengths = np.linalg.norm(vectors, axis=1)
        needed = self.least_lengths()
        longest = lengths.max(initial=0)
        possible = needed <= longest
        cosines = needed / (longest or 1)
        by_length = np.flatnonzero(possible & (cosines < COORDINATE_COSINE))
        if len(by_length):
            self._multiply(by_length, ids, vectors, np.flatnonzero(lengths >= needed[by_length].min()))
        by_coordinate = possible & (cosines >= COORDINATE_COSINE)
        for coordinate in np.unique(self.strongest[by_coordinate]):
            chosen = np.flatnonzero(by_coordinate & (self.strongest == coordinate))
            # Vectors within an angle of the query are within it along any coordinate, too.
            along = np.arccos(np.clip(vectors[:, coordinate] / np.where(lengths > 0, lengths, 1), -1, 1))
            spread = np.arccos(np.clip(cosines[chosen], -1, 1)) + 1e-6
            self._multiply(chosen, ids, vectors, np.flatnonzero(
                (along >= (self.angles[chosen] - spread).min()) & (along <= (self.angles[chosen] + spread).max())))

    def _multiply(self, chosen: np.ndarray, ids: np.ndarray, vectors: np.ndarray, left: np.ndarray) -> None:
        """Compare the chosen queries with the vectors that are left."""
        ids, vectors, k = ids[left], vectors[left], self.scores.shape[1]
        for part in np.array_split(chosen, -(-len(chosen) * len(left) // SCORES) or 1):
            products = self.queries[part] @ vectors.T
            last = self.scores[part, -1:]
            better = (products > last) | ((products == last) & (ids < self.found[part, -1:]))
            row, column = np.nonzero(better & (products >= self.floors[part, None]) & (ids != self.ids[part, None]))
            touched, place = np.unique(row, return_inverse=True)
            now = part[touched]
            rows = np.concatenate([np.repeat(np.arange(len(now)), k), place])
            scores = np.concatenate([self.scores[now].ravel(), products[row, column]])
            found = np.concatenate([self.found[now].ravel(), ids[column]])
            order = np.lexsort((found, -scores, rows))
            best = order[np.searchsorted(rows[order], np.arange(len(now)))[:, None] + np.arange(k)]
            self.scores[now], self.found[now] = scores[best], found[best]


def _usable(vectors: DataFrame, asked: Column, key: str, vector: str) -> DataFrame:
    """(id, vector, length, asked) of the rows with an id and a vector of finite values."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                           F.coalesce(asked, F.lit(False)).alias("asked"))
            .filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))))


def _with_floors(queries: DataFrame, longest: pa.Table, k: int) -> DataFrame:
    """Queries with ``floor``, their k-th best product with the given vectors, and the length it asks of others."""
    met = queries.sparkSession.sparkContext.broadcast(longest.combine_chunks().to_batches())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BUCKET):
                own = batch.slice(begin, BUCKET)
                best = BestProducts(own.column("id").to_numpy(), _matrix(own.column("vector")), k)
                for vectors in met.value:
                    best.meet(vectors.column("id").to_numpy(), _matrix(vectors.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(best.scores[:, -1]), pa.array(best.least_lengths())],
                    names=[*own.schema.names, "floor", "needed"])

    return queries.mapInArrow(rows, "query long, id long, vector array<double>, floor double, needed double")


def _search(k: int):
    """Tasks read one block's queries, then one share's vectors from the longest on, for one meeting after another."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, queries, best = None, [], None
        for batch in batches:
            place = np.stack([batch.column(name).to_numpy() for name in ("meeting", "kind")])
            edges = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            for begin, end in zip([0, *edges], [*edges, batch.num_rows]):
                part = batch.slice(begin, end - begin)
                if place[0, begin] != meeting:
                    if best is not None:
                        yield _found(best, queries)
                    meeting, queries, best = place[0, begin], [], None
                if place[1, begin] == 0:
                    queries.append(part)
                    continue
                if best is None:
                    queries = pa.Table.from_batches(queries).combine_chunks().to_batches()[0]
                    best = BestProducts(queries.column("id").to_numpy(), _matrix(queries.column("vector")), k,
                                        queries.column("floor").to_numpy())
                for start in range(0, part.num_rows, BUCKET):
                    bucket = part.slice(start, BUCKET)
                    best.meet(bucket.column("id").to_numpy(), _matrix(bucket.column("vector")))
        if best is not None:
            yield _found(best, queries)
    return rows


def _found(best: BestProducts, queries: pa.RecordBatch) -> pa.RecordBatch:
    row, place = np.nonzero(best.found != _NO_ID)
    return pa.RecordBatch.from_arrays(
        [queries.column("query").take(pa.array(row)), pa.array(best.ids[row]), pa.array(best.found[row, place]),
         pa.array(best.scores[row, place])], names=["query", "query_id", "id", "score"])


def top_products(vectors: DataFrame, asked: Column, k: int, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` greatest inner products of each row for which ``asked`` holds.

    All rows but those with the query's own id are candidates, and ties go to
    the smaller id. Rows without an id, and vectors that are null or hold null
    or non-finite values, take no part. Of vectors of different sizes, the
    shorter one counts as if it ended in zeros. A candidate that is repeated
    is found as often. A query that is repeated is asked once; another vector
    under the same id is a query of its own. Other columns are ignored.
    """
    rows = staged(_usable(vectors, asked, key, vector), "search-vectors")
    longest = rows.orderBy(F.desc("length"), "id").limit(FIRST_MET).select("id", "vector").toArrow()
    queries = (rows.filter("asked").select(F.xxhash64("id", "vector").alias("query"), "id", "vector")
               .dropDuplicates(["query"]))
    queries = _with_floors(queries, longest, k)
    blocks = max(1, -(-rows.filter("asked").count() // QUERY_BLOCK))
    queries = staged(queries.withColumn("block", F.pmod("query", F.lit(blocks))), "search-queries")
    shares = max(1, -(-rows.count() // SHARE))
    needed = {row["block"]: row["needed"] for row in queries.groupBy("block").agg(F.min("needed").alias("needed")).collect()}
    meets = F.filter(F.array(*(F.struct(F.lit(block).alias("block"), F.lit(length).alias("needed"))
                               for block, length in (needed or {0: float("inf")}).items())),
                     lambda block: block["needed"] <= F.col("length"))
    sent = rows.select(F.explode(meets).alias("to"), F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share"), "id",
                       "vector", "length")
    asked_of = queries.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    met = (asked_of.select((F.col("block") * shares + F.col("share")).alias("meeting"), F.lit(0).alias("kind"),
                           F.lit(0.0).alias("order"), "query", "id", "vector", "floor")
           .unionByName(sent.select((F.col("to.block") * shares + F.col("share")).alias("meeting"),
                                    F.lit(1).alias("kind"), (-F.col("length")).alias("order"), "id", "vector"),
                        allowMissingColumns=True))
    found = (met.repartition("meeting").sortWithinPartitions("meeting", "kind", "order").drop("order")
             .mapInArrow(_search(k), "query long, query_id long, id long, score double"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth embedding with all others, in steps of 1/64 per component."""
    embeddings = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    usable = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = top_products(embeddings.withColumn("embedding", F.when(usable, steps)), F.col("vec_id") % 20 == 0, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
