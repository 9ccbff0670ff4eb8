"""Prefix trie, token alignment and vector search against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import (contamination, mixing, ngram_model, personal_data, prefix_trie, quality, shingle_join,
                          token_alignment, vector_search)


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members, ends, words = defaultdict(list), defaultdict(list), {(): 0}
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            if depth:
                words[turns[:depth]] = len(turns[depth - 1][1].split())
        ends[turns].append(key)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * words[node]
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(members[node][0], len(node)): (
        members[node[:-1]][0] if node else None, len(members[node]), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node in members}


@pytest.mark.parametrize("piece", [3, 1024])
def test_trie_of_made_up_conversations(spark, monkeypatch, piece):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    draw = random.Random(3)
    conversations = {key: [(draw.choice(["user", ""]), draw.choice(["a", "b c", ""])) for _ in range(draw.randrange(6))]
                     for key in range(60)}
    conversations |= {100 + i: [("user", "the same")] * 2 for i in range(40)}
    conversations[7] = [("user", f"turn {i % 3}") for i in range(37)]
    conversations[8] = conversations[7][:20] + [("user", "another way")]
    rows = [(key, None if at == 0 else at, role or None, text or None)
            for key, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    ids = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(prefix_trie.numbered_turns(turns.withColumn("step", F.lit("clash"))), ids).collect()
    assert {(row[0], row[1]): tuple(row[2:]) for row in found} == expected_nodes(conversations)
    assert len(found) == len(expected_nodes(conversations))


def test_trie_without_turns(spark):
    turns = prefix_trie.numbered_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert prefix_trie.prefix_nodes(turns).isEmpty()
    alone = prefix_trie.prefix_nodes(turns, spark.createDataFrame([(4,), (9,)], "conv_id long")).collect()
    assert [tuple(row) for row in alone] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())]


def overlaps(one: list[int], other: list[int], pair: token_alignment.TokenizerPair) -> list[tuple[int, int]]:
    """Walk along both texts at once and note which tokens are passed together."""
    found, left, right = [], 0, 0
    one, other = list(reversed(one)), list(reversed(other))
    while one and other:
        found.append((one[-1], other[-1]))
        left, right = left or len(pair.first_bytes[one[-1]]), right or len(pair.second_bytes[other[-1]])
        step = min(left, right)
        left, right = left - step, right - step
        if not left:
            one.pop()
        if not right:
            other.pop()
    return found


@pytest.mark.parametrize("frequent", [4, 1 << 20])
def test_alignment_of_two_tokenizers(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    pair = token_alignment.load_tokenizers(os.environ["TOKENIZER_DIR"])
    draw = random.Random(2)
    bits = ["the ", "Überprüfung ", "réaction", "\n\n", "  ", "1234", "naïve ", "🙂", "<|endoftext|>", "</s>", "x" * 50]
    texts = [None, "", " ", "a▁b", "\t"] + ["".join(draw.choices(bits, k=draw.randrange(1, 30))) for _ in range(40)]
    texts += [texts[10]] * 3 + ["the naïve " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(3)
    found = token_alignment.with_link_counts(token_alignment.with_alignment(docs, pair), pair).collect()
    ids = {i: pair.encode([text]) for i, text in enumerate(texts)}
    links = {i: overlaps(one[0], other[0], pair) for i, (one, other) in ids.items()}
    counts = Counter(link for own in links.values() for link in set(own))
    best = {}
    for (a, _), times in counts.items():
        best[a] = max(times, best.get(a, 0))
    assert len(found) == len(texts)
    for row in found:
        one, other = (side[0] for side in ids[row["row"]])
        assert (row["n_a"], row["n_b"], row["text"]) == (len(one), len(other), texts[row["row"]])
        groups = [[part.split(",") for part in group.split("|")] for group in row["groups"].split(";") if group]
        assert [int(i) for group in groups for i in group[0]] == one
        assert [int(i) for group in groups for i in group[1]] == other
        assert row["n_groups"] == len(groups)
        own = links[row["row"]]
        assert row["n_links"] == len(own)
        assert row["count_sum"] == sum(counts[link] for link in own)
        assert row["n_best"] == sum(counts[link] == best[link[0]] for link in own)
    assert [row["n_a"] for row in sorted(found)[:4]] == [0, 0, len(ids[2][0][0]), 0]
    none = token_alignment.with_alignment(docs.limit(0), pair)
    assert token_alignment.with_link_counts(none, pair).isEmpty()


@pytest.mark.parametrize("sizes", [(4096, 8192, 8192), (8, 5, 30)])
def test_greatest_products_are_those_of_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(("FIRST_MET", "QUERY_BLOCK", "SHARE"), sizes):
        monkeypatch.setattr(vector_search, name, size)
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(size=(200, 6)) * draw.exponential(4, size=(200, 1)) * 3)
    vectors[50:90] = vectors[50]                     # one common vector, so that ties go by id
    vectors[100] = 0
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    table = table.withColumn("id", F.lit("clash")).withColumn("length", F.lit(1)).repartition(4)
    found = defaultdict(list)
    for row in sorted(vector_search.top_products(table, F.col("vec_id") % 5 == 0, 7).collect()):
        assert row["rank"] == len(found[row["query_id"]]) + 1
        found[row["query_id"]].append((row["id"], row["score"]))
    for query in range(0, 200, 5):
        others = sorted((-float(vectors[i] @ vectors[query]), i) for i in range(200) if i != query)
        assert found.pop(query) == [(i, -score) for score, i in others[:7]]
    assert not found


def test_search_in_small_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (5, [3.0]), (7, [])], "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, F.col("vec_id") < 7, 3).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 5, 3.0), (0, 2, 7, 0.0), (5, 1, 0, 3.0), (5, 2, 7, 0.0)]
    assert vector_search.top_products(table.limit(0), F.lit(True), 3).isEmpty()
    assert vector_search.top_products(table, F.lit(False), 3).isEmpty()


def test_columns_with_the_names_of_helpers_are_kept(spark):
    names = ["words", "lines", "_words", "source", "_source", "copy", "possible", "_possible", "known_logs", "text_hash", "_text"]
    row = ("one two three four five six seven eight nine ten " * 3).strip()
    docs = spark.createDataFrame([(i, row + str(i), *names) for i in range(3)],
                                 "doc_id long, text string, " + ", ".join(f"{name} string" for name in names))
    items = spark.createDataFrame([(1, "not there")], "item_id long, text string")
    for result in (quality.with_quality(docs), mixing.with_copies(docs), mixing.mixed(docs), personal_data.with_personal_data(docs),
                   ngram_model.with_scores(docs, F.lit(True)), shingle_join.without_near_copies(docs),
                   contamination.without_passages(docs, items)):
        rows = result.select(*names).distinct().collect()
        assert [tuple(found) for found in rows] == [tuple(names)]
