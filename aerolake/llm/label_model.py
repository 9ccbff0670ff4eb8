"""Weak supervision: how far to trust rules that vote on a yes-or-no question, without labels.

Each rule votes 1 (yes), -1 (no) or 0 (abstains). Expectation-maximisation
alternates between the probability of "yes" for each combination of votes
and how often each rule votes either way, or abstains, for either answer.
It needs only the counts of distinct vote combinations, which Spark
aggregates: at most 3 ** rules of them, however many rows voted.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_RULES = 8           # at most 6,561 vote combinations reach the Spark driver
ROUNDS = 200             # EM stops earlier, once no weight moves by more than TOLERANCE
TOLERANCE = 1e-4
FIRST_BELIEF = 2.0       # log-odds that one vote is worth at the start


@dataclass(frozen=True)
class VoteWeights:
    """Log-odds for "yes": the prior, and for each rule what its no, silence and yes add."""

    prior: float
    rules: tuple[tuple[float, float, float], ...]

    def odds(self, votes: tuple[int, ...]) -> float:
        return self.prior + sum(own[vote + 1] for own, vote in zip(self.rules, votes))

    def probability(self, votes: Column) -> Column:
        """Posterior probability of "yes" for an array of votes."""
        total = F.lit(self.prior)
        for rule, (no, silent, yes) in enumerate(self.rules):
            vote = votes[rule]
            total = total + F.when(vote < 0, no).when(vote > 0, yes).otherwise(silent)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_votes(votes: DataFrame, rules: int, prior: float = 0.5) -> VoteWeights:
    """Learn the weights from a DataFrame with one array column ``votes``.

    ``prior`` is the share of "yes" assumed at the start. A yes vote never
    counts against "yes" nor a no vote for it, which fixes the sense of the
    two answers. Rows on which every rule abstains teach nothing. Without
    other rows the weights are the starting ones.
    """
    if rules > MOST_RULES:
        raise ValueError(f"at most {MOST_RULES} rules can vote, not {rules}")
    counts = {tuple(row["votes"]): row["rows"]
              for row in votes.groupBy("votes").agg(F.count(F.lit(1)).alias("rows")).collect() if any(row["votes"])}
    weights = VoteWeights(log(prior / (1 - prior)), ((-FIRST_BELIEF, 0.0, FIRST_BELIEF),) * rules)
    for _ in range(ROUNDS if counts else 0):
        fresh = _next_weights(counts, weights)
        moved = max(abs(a - b) for new, old in zip(fresh.rules, weights.rules) for a, b in zip(new, old))
        weights = fresh
        if moved < TOLERANCE:
            break
    return weights


def _next_weights(counts: dict[tuple[int, ...], int], weights: VoteWeights) -> VoteWeights:
    yes, no = 1.0, 1.0
    cast = [[[0.5, 0.5] for _ in range(3)] for _ in weights.rules]   # by rule and vote: rows with "yes", with "no"
    for combination, rows in counts.items():
        chance = 1 / (1 + exp(-max(-500.0, min(500.0, weights.odds(combination)))))
        yes, no = yes + rows * chance, no + rows * (1 - chance)
        for own, vote in zip(cast, combination):
            own[vote + 1][0] += rows * chance
            own[vote + 1][1] += rows * (1 - chance)
    found = []
    for own in cast:
        against, silent, for_it = (log((a / (yes + 0.5)) / (b / (no + 0.5))) for a, b in own)
        found.append((min(0.0, against), silent, max(0.0, for_it)))
    return VoteWeights(log(yes / no), tuple(found))
