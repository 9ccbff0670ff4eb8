"""Identity clusters: transponder addresses and registrations linked wherever they co-occur.

Connected components by alternating stars: each node's larger neighbours are
linked to the least node around it, then its smaller ones are. Every
component shrinks to a star around its least node in about log(n) rounds,
however long its chains are. Each round is two joins and two aggregates
over the links, and ends in ``checkpoint()``. Rounds go on until the links
no longer change, so a result is always complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def node(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), value)


def address_node(icao: Column) -> Column:
    return F.when(~F.contains(icao, F.lit("~")) & (F.trim(icao) != ""), node("icao", F.upper(F.trim(icao))))


def registration_node(reg: Column) -> Column:
    return F.when(F.trim(reg) != "", node("reg", F.upper(F.trim(reg))))


def edges_from(df: DataFrame, icao: Column, reg: Column) -> DataFrame:
    """Address-registration edges of the rows where both values are present."""
    return (df.select(address_node(icao).alias("a"), registration_node(reg).alias("b"))
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, cluster) where cluster is the least node of the node's component.

    ``edges`` has the columns a and b of one type; nulls and loops are ignored.
    """
    pairs = (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = _fingerprint(pairs)
    while True:
        both_ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both_ways.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("_least"))
        large = (both_ways.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = (large.join(least, "a").filter("b != _least")
                 .select(F.col("b").alias("a"), F.col("_least").alias("b")))
        pairs = small.unionByName(least.withColumnRenamed("_least", "b")).distinct().checkpoint()
        now = _fingerprint(pairs)
        if now == seen:
            break
        seen = now
    centres = pairs.select(F.col("b").alias("node")).distinct().withColumn("cluster", F.col("node"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("cluster")).unionByName(centres)


def clusters_with_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return (components.join(sizes, "cluster")
            .select(F.substring_index("node", ":", 1).alias("kind"),
                    F.expr("substr(node, instr(node, ':') + 1)").alias("value"), "cluster", "size"))
