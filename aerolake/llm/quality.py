"""Document quality by weak supervision: simple rules vote, and their estimated accuracies weigh the votes.

A rule looks at one measure of the text and says good, bad or nothing. No
single rule decides: ``label_model`` learns from all documents how much each
vote tells, and a document is kept when its probability of being good
reaches a threshold. Only very short and highly repetitive texts fail
outright. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.label_model import fit_votes
from aerolake.llm.staging import free_name, staged
from aerolake.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
WINDOW = 8                   # words in a window that counts as repeated text
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
PLAIN_WORD = r"""(?<!\S)["'(]?[\p{L}\p{M}\p{N}'’-]++[.,;:!?।॥۔،؛؟]?[")]?(?!\S)"""
LEAST_GOOD = 0.5             # probability of being good from which a document is kept


def _given(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas inside refer to it many times."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between white space; none for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows that occur twice or more."""
    windows = _given(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.when(
        F.size(hashes) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                    lambda at: F.xxhash64(*(F.get(hashes, at + step) for step in range(WINDOW)))))
        .otherwise(F.array().cast("array<bigint>")))

    def places(ordered: Column) -> Column:
        def twice(own: Column, at: Column) -> Column:
            return (F.coalesce(F.get(ordered, at - 1)["window"] == own["window"], F.lit(False))
                    | F.coalesce(F.get(ordered, at + 1)["window"] == own["window"], F.lit(False)))
        return F.array_sort(F.transform(F.filter(ordered, twice), lambda own: own["at"]))

    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, start, lambda sofar, at: F.struct(
            (sofar["words"] + F.least(F.lit(WINDOW), at - sofar["last"])).alias("words"), at.alias("last")),
            lambda sofar: sofar["words"])

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            covered(_given(ordered, places)))

    return _given(windows, count)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``measures`` of the whole text. Null texts have no words."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words, own_lines = free_name(docs, "words"), free_name(docs, "lines")
    plain = docs.withColumn(words, words_of(content)).withColumn(own_lines, lines)
    letters = F.length(F.regexp_replace(content, r"[^A-Za-z]+", ""))
    return plain.withColumn("measures", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(_without(content, SPACES)).cast("long").alias("word_chars"),
        (F.length(content) - F.length(_without(content, "#*$%&|<>"))).cast("long").alias("n_symbols"),
        (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col(words)).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda word, at: word == F.get(words, at - 1))).cast("long").alias("n_stutters"),
        F.size(own_lines).cast("long").alias("n_lines"),
        letters.cast("long").alias("n_letters"),
        F.length(F.regexp_replace(content, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        (F.length(content) - F.length(_without(content, "!?"))).cast("long").alias("n_marks"),
        F.regexp_count(content, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
    )).drop(words, own_lines)


def rule_votes(measures: Column) -> Column:
    """One vote per rule: 1 for good, -1 for bad, 0 where the rule has nothing to say.

    The share of plain words speaks for or against a text; the other rules
    each know one kind of junk and are silent elsewhere. Texts too short to
    judge get no votes.
    """
    def per_word(name: str) -> Column:
        return measures[name] / F.greatest(measures["n_words"], F.lit(1))

    bad = [per_word("n_symbols") > 0.1,
           measures["n_capitals"] > 0.5 * measures["n_letters"],
           per_word("n_marks") > 0.3,
           per_word("n_repeat_words") > 0.25,
           per_word("n_stutters") > 0.2,
           (measures["n_dup_lines"] >= 3) & (measures["n_dup_lines"] > 0.3 * measures["n_lines"]),
           (per_word("word_chars") < 2) | (per_word("word_chars") > 15)]
    plain = F.when(per_word("n_plain_words") < 0.7, -1).when(per_word("n_plain_words") > 0.9, 1).otherwise(0)
    votes = [plain, *(F.when(found, -1).otherwise(0) for found in bad)]
    return F.array(*(F.when(measures["n_words"] >= LEAST_WORDS, vote).otherwise(0) for vote in votes))


RULES = 8


def with_quality(docs: DataFrame, text: str = "text", carry: list[str] | None = None,
                 least_good: float = LEAST_GOOD) -> DataFrame:
    """``carry`` columns (all by default) of every row with ``measures``, ``votes``, ``good``, ``base_failed``, ``kept``.

    Texts under 20 words, null and empty ones among them, and texts of which
    over 30 % is repeated fail outright. An empty table gives an empty
    result. Repeated rows each count and each stay. Columns of the input
    that bear one of the new names are replaced.
    """
    added = ["measures", "votes", "good", "base_failed", "kept"]
    wanted = [c for c in (docs.columns if carry is None else carry) if c not in added]
    plain = docs.select(*dict.fromkeys([*wanted, text]))
    measured = staged(with_measures(plain, text).select(*wanted, "measures")
                      .withColumn("votes", rule_votes(F.col("measures"))), "quality-measures")
    weights = fit_votes(measured.select("votes"), RULES, prior=0.8)
    own = F.col("measures")
    return (measured.withColumn("good", weights.probability(F.col("votes")))
            .withColumn("base_failed", (own["n_words"] < LEAST_WORDS)
                        | (100 * own["n_repeat_words"] > MOST_REPEATED_PERCENT * own["n_words"]))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least_good)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, probability and verdict of every document."""
    scored = with_quality(read_table(spark, folder, "documents", ["doc_id", "text"]), carry=["doc_id"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *(F.col("measures")[n].alias(n) for n in names), "base_failed", "kept", "good")
