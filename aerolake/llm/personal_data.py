"""Personal data in texts: what fixed patterns prove, and credentials that weak evidence points to.

E-mail addresses, IP addresses, payment cards and phone numbers have exact
rules. Credentials such as access tokens have none: any long run of letters
and digits may be one. For these, labelers vote by the shape of the run, by
word lists and by the text before it. ``label_model`` estimates how far to
trust each labeler, and the probabilities that follow train a naive Bayes
classifier on simple features, which decides.

Everything is built from DataFrame functions. Spans are counted in code
points, and their ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.label_model import fit_votes
from aerolake.llm.staging import free_name, staged
from aerolake.sources.tables import read_table


@dataclass(frozen=True)
class Pattern:
    """A kind of personal data: its regular expression, a text without which it can't occur, and the final check.

    The expressions don't give back what they matched, and start only where
    a run of their characters starts or the last match ended. So their time
    stays in proportion to the text.
    """

    kind: str
    expression: str
    needs: str

    def valid(self, match: Column) -> Column:
        digits = F.regexp_replace(match, "[^0-9]+", "")
        if self.kind == "ip":
            part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
            return F.rlike(match, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
        if self.kind == "card":
            return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
        if self.kind == "phone":
            return F.length(digits).between(8, 15)
        return F.lit(True)


PATTERNS = (
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Pattern("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9][.][0-9]"),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]"),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
)
CREDENTIAL = Pattern("credential", r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+", "[A-Za-z0-9_+/-]{16}")
KINDS = (*(pattern.kind for pattern in PATTERNS), CREDENTIAL.kind)

SECRET_WORDS = "token|secret|password|passwd|pwd|key|apikey|auth|bearer|credential"
PLAIN_WORDS = "http|https|www|commit|checksum|sha|md5|isbn|doi|version|file|path"
CONTEXT = 24                # characters before a match that labelers see
LABELERS = 4

_MARK = "\x01"


def _matches(text: Column, pattern: Pattern) -> Column:
    """Array of (start, end, value, before) of the leftmost non-overlapping matches, in order."""
    nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    # Marks around each match cut the text into gaps and matches by turns. A mark of the text's own is masked first.
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit("\x02")), pattern.expression, f"{_MARK}$0{_MARK}")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("gap"), nothing.alias("found"))

    def step(sofar: Column, piece: Column) -> Column:
        end = sofar["at"] + F.length(piece)
        match = F.struct(sofar["at"].alias("start"), end.alias("end"), piece.alias("value"), sofar["gap"].alias("before"))
        return F.struct(end.alias("at"), (~sofar["inside"]).alias("inside"), F.right(piece, F.lit(CONTEXT)).alias("gap"),
                        F.when(sofar["inside"], F.array_append(sofar["found"], match))
                        .otherwise(sofar["found"]).alias("found"))

    found = F.aggregate(F.split(marked, _MARK), start, step, lambda sofar: sofar["found"])
    return F.when(F.rlike(text, F.lit(pattern.needs)), found).otherwise(nothing)


def _spans(text: Column, pattern: Pattern) -> Column:
    return F.transform(F.filter(_matches(text, pattern), lambda match: pattern.valid(match["value"])),
                       lambda match: F.struct(F.lit(pattern.kind).alias("kind"), match["start"], match["end"]))


def _labelled(match: Column) -> Column:
    """A possible credential with its votes and features."""
    value, before = match["value"], F.lower(match["before"])
    digits = F.length(F.regexp_replace(value, "[^0-9]+", "")) / F.length(value)

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    votes = F.array(
        vote(F.rlike(value, F.lit("^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[A-Z0-9]{20})$")) & (digits > 0),
             F.rlike(value, F.lit("^[^0-9]+$|^[^A-Za-z]+$"))),
        vote(F.rlike(before, F.lit(rf"(?:^|[^a-z])(?:{SECRET_WORDS})[^a-z]*$")),
             F.rlike(before, F.lit(rf"(?:^|[^a-z])(?:{PLAIN_WORDS})[^a-z]*$"))),
        vote(F.rlike(before, F.lit("""[=:]\\s*["']?$""")), F.rlike(before, F.lit("[a-z.,;] ?$"))),
        vote(digits.between(0.2, 0.8), digits < 0.05))
    features = F.array(
        F.concat(F.lit("length "), F.least(F.floor(F.length(value) / 8), F.lit(10))),
        F.concat(F.lit("digits "), F.floor(digits * 5)),
        F.concat(F.lit("upper "), F.rlike(value, F.lit("[A-Z]")), F.lit(" lower "), F.rlike(value, F.lit("[a-z]"))),
        F.concat(F.lit("joined "), F.rlike(value, F.lit("[_+/-]"))),
        F.concat(F.lit("quoted "), F.rlike(before, F.lit("""["'`]$"""))),
        F.concat(F.lit("assigned "), F.rlike(before, F.lit("[=:][^a-z0-9]*$"))),
        F.concat(F.lit("named "), F.rlike(before, F.lit(SECRET_WORDS))))
    return F.struct(match["start"].alias("start"), match["end"].alias("end"), votes.alias("votes"),
                    features.alias("features"))


def _feature_odds(possible: DataFrame, chance: Column) -> tuple[float, dict[str, float]]:
    """Naive Bayes: log-odds for a credential, overall and by feature. There are a few dozen distinct features."""
    sums = (possible.select(chance.alias("yes"), F.explode(F.array_append("features", F.lit("any"))).alias("feature"))
            .groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")).collect())
    odds = {row["feature"]: log((row["yes"] + 0.5) / (row["no"] + 0.5)) for row in sums}
    overall = odds.pop("any", 0.0)
    return overall, {name: value - overall for name, value in odds.items()}


def with_personal_data(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``carry`` columns (all by default) of every row with ``base_spans`` and ``spans``: arrays of (kind, start, end).

    ``base_spans`` has what the fixed patterns find, in the order of
    ``KINDS`` and then by start; ``spans`` has the credentials too. Null and
    empty texts have no spans. Kinds are searched one by one, so spans of
    different kinds may overlap. Input columns that bear one of the new
    names are replaced.
    """
    wanted = [c for c in (docs.columns if carry is None else carry) if c not in ("base_spans", "spans")]
    maybe = free_name(docs, "possible")
    content = F.coalesce(F.col(text), F.lit(""))
    found = staged(docs.select(*dict.fromkeys([*wanted, text])).select(
        *wanted, F.concat(*(_spans(content, pattern) for pattern in PATTERNS)).alias("base_spans"),
        F.transform(F.filter(_matches(content, CREDENTIAL), lambda match: F.rlike(match["value"], F.lit("[0-9]"))),
                    _labelled).alias(maybe)), "personal-data")
    possible = found.select(F.explode(maybe).alias("one")).select("one.votes", "one.features")
    weights = fit_votes(possible.select("votes"), LABELERS)
    overall, odds = _feature_odds(possible, weights.probability(F.col("votes")))
    known = F.create_map(*(F.lit(x) for pair in odds.items() for x in pair)) if odds else None

    def decided(one: Column) -> Column:
        if known is None:
            return F.lit(False)
        return F.aggregate(one["features"], F.lit(overall),
                           lambda total, name: total + F.coalesce(F.try_element_at(known, name), F.lit(0.0))) > 0

    added = F.transform(F.filter(maybe, decided), lambda one: F.struct(
        F.lit(CREDENTIAL.kind).alias("kind"), one["start"], one["end"]))
    return found.withColumn("spans", F.concat("base_spans", added)).drop(maybe)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"], span["end"], span["kind"])))
    nothing = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def join(sofar: Column, span: Column) -> Column:
        last = F.element_at(sofar, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                          last["kind"].alias("kind"))
        return F.when((F.size(sofar) > 0) & (span["start"] < F.try_element_at(sofar, F.lit(-1))["end"]),
                      F.array_append(F.slice(sofar, F.lit(1), F.size(sofar) - 1), longer)).otherwise(
            F.array_append(sofar, span))

    def written(merged: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            begin = F.coalesce(F.get(merged, at - 1)["end"], F.lit(0))
            return F.concat(F.substring(text, begin + 1, span["start"] - begin), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        rest = F.substring(text, F.element_at(merged, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(merged, piece), ""), rest)

    merged = F.aggregate(ordered, nothing, join)
    return F.when(F.size(spans) > 0, F.transform(F.array(merged), written)[0]).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = with_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]), carry=["doc_id"])

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(pattern.kind) for pattern in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
