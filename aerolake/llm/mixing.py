"""Mixing sources to target shares of the training words.

The words of each source are counted, each source gets a target, and the
rate ``target / words`` says how often each of its documents is used: every
document is taken ``floor(rate)`` times, and once more with a probability
equal to the fraction. That draw depends on a hash of the document, so a
rerun makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.staging import free_name, staged
from aerolake.sources.tables import read_table

WEIGHTS = (1, 2, 3)      # of the sources in order of their names, repeating
MOST_REPEATS = 3         # no source is used more often than this


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from ``sizes``, one row (source, source_size) per source.

    The targets add up to all words. Each is in proportion to the source's
    weight, but at most ``most_repeats`` times its words; what exceeds that
    goes to the other sources by weight. So every target is the smaller of
    its limit and ``level * weight`` for one common level, which is found
    from running sums over the sources in the order in which they reach
    their limits. Null is a source of its own and comes last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    known = (sizes.withColumn("weight", weight)
             .withColumn("limit", F.lit(float(most_repeats)) * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = known.withColumn("level", left / open_weight)
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    # The first source below its limit sets the level; later rows would only repeat or exceed it.
    level = F.first(free, ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def with_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
                weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Every row with its ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    Null and empty texts have size 0 and are taken at their source's rate
    like others. Rows with equal key and text share their draw. An empty
    table gives an empty result. Input columns that bear one of the new
    names are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    plain = docs.drop(*(c for c in added if c not in (key, text, source)))
    sizes = (plain.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
             .groupBy("source").agg(F.sum("size").alias("source_size")))
    # As a stored table the targets have a known size, by which Spark decides whether to broadcast them.
    targets = staged(source_targets(sizes, weights, most_repeats), "source-targets")
    own = free_name(plain, "source")
    targets = targets.withColumnRenamed("source", own)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11) / F.lit(float(1 << 53))
    return (plain.join(targets, plain[source].eqNullSafe(targets[own])).drop(targets[own])
            .withColumn("size", word_count(F.col(text)))
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their input columns: each row as often as ``with_copies`` takes it."""
    taken = with_copies(docs, **options).filter("copies > 0")
    repeated = taken.withColumn(free_name(taken, "copy"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*(c for c in docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its words, its source's words and target, and the words that the mix takes from it."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
