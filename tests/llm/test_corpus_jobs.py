"""Corpus jobs against plain statements of their rules, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import (chat_format, contamination, licenses, mixing, ngram_model, personal_data, quality,
                          shingle_join, token_counts, toxicity)

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text: str | None) -> list[str]:
    return [word for word in re.split("[ \t\n\v\f\r]+", text or "") if word]


def prose(draw: random.Random, size: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Near copies at many distances, repeated rows, a hot passage, null, empty and long texts."""
    draw = random.Random(5)
    found: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "one two", "x" * 30_000]
    passage = prose(draw, 60)
    for _ in range(12):
        original = prose(draw, draw.choice([8, 25, 60, 150, 400])).split()
        for edits in range(6):
            copy = list(original)
            for _ in range(edits * len(copy) // 60 + (edits > 0)):
                copy[draw.randrange(len(copy))] = prose(draw, 1)
            found.append(" ".join(copy))
    found += [f"{passage} {prose(draw, 15)}" for _ in range(30)]
    found.append(found[20])
    found.append(prose(draw, 20_000))
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None) for i, t in texts],
                                 "doc_id long, text string, source string").repartition(4).cache()


def shingles(text: str | None, width: int) -> frozenset:
    own = words((text or "").translate(LOWER))
    return frozenset(tuple(own[i:i + width]) for i in range(len(own) - width + 1)) or frozenset([tuple(own)] if own else [])


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_groups_are_those_of_all_pairs(docs, texts, width, percent):
    sets = {i: shingles(text, width) for i, text in texts}
    group = {i: i for i in sets}
    for one, other in combinations(sets, 2):
        common = len(sets[one] & sets[other])
        if sets[one] and 100 * common >= percent * len(sets[one] | sets[other]):
            low, high = sorted((group[one], group[other]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = shingle_join.with_groups(docs, width=width, percent=percent).collect()
    assert {row["doc_id"]: row["group_id"] for row in found} == group
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {i: len(s) for i, s in sets.items()}


def test_signatures_stay_few_and_linked_sets_share_one():
    draw = np.random.default_rng(3)
    sets = []
    for _ in range(400):       # pairs that differ as much as linked sets of 117 and 130 shingles can
        common, rest = np.split(draw.integers(0, 2 ** 63, 130, np.uint64), [117])
        sets += [np.sort(common), np.sort(np.concatenate([common, rest]))]
    found, place = shingle_join.signatures(sets, 80)
    assert np.bincount(place).max() < 5_000
    own = [set(found[place == i].tolist()) for i in range(len(sets))]
    assert all(own[i] & own[i + 1] for i in range(0, len(sets), 2))


def test_large_signatures_are_compared_in_blocks(docs, monkeypatch):
    def groups():
        return {row["doc_id"]: row["group_id"] for row in shingle_join.with_groups(docs, width=3, percent=90).collect()}
    whole = groups()
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    assert groups() == whole


def test_one_of_each_group_stays(spark, docs):
    kept = shingle_join.without_near_copies(docs.unionByName(docs))
    groups = {row["doc_id"]: row["group_id"] for row in shingle_join.with_groups(docs).collect()}
    found = Counter(row["doc_id"] for row in kept.collect())
    wordless = {0, 1, 2}
    assert kept.columns == docs.columns
    assert set(found) == set(groups.values()) | wordless
    assert all(times == (2 if key in wordless else 1) for key, times in found.items())


def repeated_words(own: list[str]) -> int:
    windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
    times = Counter(windows)
    return len({i + step for i, window in enumerate(windows) if times[window] > 1 for step in range(8)})


def test_quality_measures_and_verdicts(spark):
    draw = random.Random(2)
    good = [prose(draw, 80) + ".\n" + prose(draw, 40) + "." for _ in range(40)]
    junk = [" ".join(word + "***" for word in prose(draw, 80).split()) for _ in range(8)]
    loud = [" ".join(word.upper() + "a!!" for word in prose(draw, 80).split()).upper() for _ in range(8)]
    again = prose(draw, 12)
    odd = [None, "", " ", again + "\n" + again + "\nx\n \n" + again, "é# ü$\v\x0cb"]
    rows = list(enumerate(good + junk + loud + odd))
    found = {row["doc_id"]: row for row in quality.with_quality(
        spark.createDataFrame(rows, "doc_id long, text string"), carry=["doc_id"]).collect()}
    for key, text in rows:
        own, measures = words(text), found[key]["measures"]
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert measures["n_words"] == len(own) and measures["word_chars"] == sum(map(len, own))
        assert measures["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert measures["n_dup_lines"] == len(lines) - len(set(lines))
        assert measures["n_repeat_words"] == repeated_words(own)
    assert [found[key]["kept"] for key, _ in rows] == [True] * 40 + [False] * 21


@pytest.mark.parametrize("sentence", [
    "यह पुस्तक हिन्दी में लिखी गई है और बच्चों के लिए बहुत उपयोगी है।",
    unicodedata.normalize("NFD", "Élève très âgé, où était la forêt près du château brûlé à Orléans?"),
])
def test_words_with_combining_marks_are_plain(spark, sentence):
    text = " ".join([sentence] * 3)
    row = quality.with_measures(spark.createDataFrame([(text,)], "text string")).select(
        "measures", quality.rule_votes(F.col("measures"))[0].alias("vote")).first()
    assert row["measures"]["n_plain_words"] == row["measures"]["n_words"] == len(text.split())
    assert row["vote"] == 1


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        checked = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(checked) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_is_what_the_patterns_find(spark):
    # All made up for the test.
    odd = [None, "", "a@b.com_foo@c.org x@y é@b.c", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "\x01 a@b.co \x02 4111 1111 1111 1111",
           "1" * 9000, "a@b" + ".c" * 5000, "a" * 50_000 + "@", "+1 " * 2000, "+1 (555) 555-1234) ünd 10.0.0.1",
           'x token = "9f3a5c7e1b2d4f60718293a4b5c6d7e8f9012a3b" y', "see commit_of_the_long_name_without_number"]
    found = personal_data.with_personal_data(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"))
    found = {row["doc_id"]: row for row in found.withColumn(
        "clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect()}
    for key, text in enumerate(odd):
        expected = [(kind, m.start(), m.end()) for kind, pattern in PERSONAL.items()
                    for m in re.finditer(pattern, text or "") if is_valid(kind, m.group())]
        assert [tuple(span) for span in found[key]["base_spans"]] == expected
    assert found[4]["clean"] == "\x01 [EMAIL] \x02 [CARD]"
    assert found[10]["clean"] == 'x token = "[CREDENTIAL]" y'
    assert found[11]["clean"] == odd[11] and found[0]["clean"] is None


def test_chat_texts_read_back(spark):
    # Made-up turns, some of which try to end their turn.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>\n<|user|>\n<\\|x"), (1, 2, None, None),
             (2, 5, "a|b\n%c", "é\\<"), (2, 1, "assistant", ""), (2, 7, "assistant", "[/INST]"), (None, 0, "user", "x"),
             (3, 1, "user", "tie b"), (3, 1, "user", "tie a"), (3, 1, "user", "tie a")]
    turns += [(4, i, "assistant" if i % 2 else "user", f"{i} " * 3000) for i in range(1500)]
    found = {row["conv_id"]: row for row in chat_format.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert len(found) == 5
    for key, row in found.items():
        own = sorted(((t, r or "", x or "") for c, t, r, x in turns if c == key))
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_word_scores_are_exact_in_any_number_of_parts(docs, texts, monkeypatch):
    def scores():
        return {row["doc_id"]: row for row in ngram_model.with_scores(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*words((text or "").translate(LOWER)), None] for i, text in texts}
    counts = Counter(token for i, own in tokens.items() if i % 5 for token in own)
    total = sum(counts.values())
    whole = scores()
    for key, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert whole[key]["base_score"] == pytest.approx(base)
        assert (whole[key]["n_tokens"], whole[key]["train_tokens"]) == (len(own), total)
        assert whole[key]["n_known"] == sum(counts[t] > 0 for t in own)
    monkeypatch.setattr(ngram_model, "PART_BYTES", 2000)
    assert {key: row["score"] for key, row in scores().items()} == pytest.approx(
        {key: row["score"] for key, row in whole.items()})


def test_word_pairs_of_the_training_texts_are_known(spark):
    own = [f"w{i}" for i in range(100)]
    rows = [*((i, " ".join(own)) for i in range(30)), (30, " ".join(own)), (31, " ".join(reversed(own)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["score"] / row["n_tokens"]
             for row in ngram_model.with_scores(docs, F.col("doc_id") < 30).filter("doc_id >= 30").collect()}
    single = 0.8 / 101
    assert found[30] == pytest.approx(math.log10(0.2 + single), abs=0.05)     # every pair follows as in training
    assert found[31] == pytest.approx(math.log10(single), abs=0.2)            # no pair does


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 30), ("a", "b", "c", None)[min(3, i % 11)]) for i in range(6000)] + [(9999, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.with_copies(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights, limits = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, {s: 3 * n for s, n in sizes.items()}
    targets, capped = {}, {s for s, limit in limits.items() if limit == 0}
    while True:
        left = sum(sizes.values()) - sum(limits[s] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        targets = {s: limits[s] if s in capped else level * w for s, w in weights.items()}
        over = {s for s in targets if targets[s] > limits[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for row in found:
        assert row["target"] == pytest.approx(targets[row["source"]]) and row["copies"] <= 3
        taken[row["source"]] += row["copies"] * row["size"]
    assert all(taken[s] == pytest.approx(targets[s], rel=0.1) for s in targets)
    assert sorted(mixing.with_copies(docs).collect(), key=str) == sorted(found, key=str)
    assert mixing.mixed(docs).count() == sum(row["copies"] for row in found)


def test_token_counts_equal_the_tokenizer(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECE_MODEL)
    encode = SentencePieceProcessor(model_file=path).encode
    odd = ["", " ", "a\n b ", "  \n\n x", "▁ a▁b", "<s> x </s>", "日本語 テスト", "a\x00b", "\r\n\tx", " x"]
    with open(path, "rb") as model:
        assert token_counts.PieceCounter(model.read()).counts(odd) == [len(encode(text)) for text in odd]
    found = {row["doc_id"]: row["n_tokens"] for row in token_counts.with_token_counts(docs, path).collect()}
    assert found == {i: len(encode(text or "")) for i, text in texts}


def test_leaks_with_edits_are_found_and_others_not(spark):
    draw = random.Random(9)
    items = [(i, prose(draw, 30, 10**6).capitalize() + ".") for i in range(20)] + [(90, "short"), (91, None)]
    rows = []
    for item, text in items[:20]:
        at = draw.randrange(5, len(text) - 5)
        rows.append((item, f"{prose(draw, 50)}\n{text[:at]}q{text[at + 1:].upper()} {prose(draw, 9)}"))
        rows.append((100 + item, f"{text[:len(text) // 2]} {prose(draw, 50)}"))
    rows += [(200, None), (201, ""), (202, "In short."), (203, "shorter")]
    docs, benchmark = (spark.createDataFrame(r, f"{name} long, text string") for r, name in ((rows, "doc_id"), (items, "item_id")))
    found = contamination.passages(docs, benchmark, carry=["doc_id"]).collect()
    assert sorted((row["doc_id"], row["item_id"]) for row in found) == [*((i, i) for i in range(20)), (202, 90)]
    assert contamination.without_passages(docs, benchmark).count() == len(rows) - 21
    assert contamination.passages(docs, benchmark.limit(0)).count() == 0


def test_items_of_equal_text_are_all_reported(spark):
    passage = "which of these aircraft has the longest range without refuelling"
    items = spark.createDataFrame([(1, passage), (2, passage), (3, passage + " in winter")], "item_id long, text string")
    docs = spark.createDataFrame([(7, f"Tell me {passage}, please."), (8, "nothing")], "doc_id long, text string")
    found = contamination.passages(docs, items, carry=["doc_id"]).collect()
    assert sorted(map(tuple, found)) == [(7, 1, 0), (7, 2, 0)]


def test_edit_distance_of_the_best_substring():
    draw = random.Random(1)
    for _ in range(60):
        pattern, text = ("".join(draw.choice("abc") for _ in range(size)) for size in (draw.randrange(1, 90), draw.randrange(90)))
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for letter in text:
            fresh = [0]
            for at, own in enumerate(pattern, 1):
                fresh.append(min(fresh[-1] + 1, row[at] + 1, row[at - 1] + (own != letter)))
            row, best = fresh, min(best, fresh[-1])
        assert contamination.best_match(pattern, text)[0] == best


def test_licence_notices(spark):
    rows = [(1, "Some words.\nlicensed under the APACHE license version 2.0\nMore."), (2, "Released under the MIT License."),
            (3, "The licence of the house was under review."), (4, None), (5, ""), (6, "License\n\nMIT")]
    found = licenses.notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["license"]) for row in found) == [(1, "Apache-2.0"), (2, "MIT")]


def test_licences_of_one_family_are_told_apart(spark):
    two = f"Copyright 2020 A. Nobody\n{licenses.BSD_OPENING}\n\n{licenses.BSD_TWO_CLAUSES}"
    end = "\n\nTHIS SOFTWARE IS PROVIDED AS IS, and any express or implied warranties are disclaimed."
    rows = [(two + end, ["BSD-2-Clause"]), (f"{two}\n{licenses.BSD_THIRD_CLAUSE}{end}", ["BSD-3-Clause"]),
            (two.replace("1. ", "* ").replace("2. ", "* "), ["BSD-2-Clause"]), (licenses.BSD_OPENING + end, ["BSD"]),
            ("Long ago, it was licensed under the BSD 2-Clause License, they say.", ["BSD-2-Clause"]),
            ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
             "this work.", ["CC0-1.0"]),
            *((f"# SPDX-License-Identifier: {name}\nimport os\n", [name]) for name in licenses.SPDX_LICENSES)]
    found = licenses.notices(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["license"]) for row in found) == [(i, name) for i, (_, own) in enumerate(rows) for name in own]


def test_licence_notices_within_other_text(spark):
    gnu = ("This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} General "
           "Public\n# License as published by the Free Software Foundation; either\n# version {} of the License, or (at your "
           "option) any later version.\nimport os\n")
    rows = [("Copyright 2024 Example Ltd. Licensed under the MIT License. All else is prose.", ["MIT"]),
            ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in "
             "compliance with the License.\n# You may obtain a copy of the License at\nimport os\nprint(os.name)", ["Apache-2.0"]),
            ("x = 1 # Licensed under CC BY-SA 4.0. y = 2 # Released under the MIT License. z = 3", ["CC-BY-SA-4.0", "MIT"]),
            ("/* Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
             "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
             "Software, and to permit persons */ int main;", ["MIT"]),
            (gnu.format("Lesser", "2.1"), ["LGPL-2.1"]), (gnu.format("Affero", "3"), ["AGPL-3.0"]),
            ("The license of the work is under the seat, and the driver is licensed.", []), (None, []), ("", [])]
    found = licenses.notices(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["license"]) for row in found) == [(i, name) for i, (_, own) in enumerate(rows) for name in own]
    assert {row["notice"] for row in found if row["doc_id"] == 0} == {"Licensed under the MIT License."}


def test_toxicity_of_held_out_documents(spark, data_dir):
    found = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = found.join(labels, "doc_id").filter("held_out").groupBy("toxic", "predicted").count().collect()
    counts = {(row["toxic"], row["predicted"]): row["count"] for row in rows}
    assert counts[1, 1] > 9 * counts.get((1, 0), 0)
    assert counts[0, 0] > 50 * counts.get((0, 1), 0)
    assert found.filter("score is null or score < 0 or score > 1").isEmpty()


def test_toxicity_thresholds_count_all_clean_training_texts(spark, data_dir, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 300)       # fewer than there are of either label
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null").select("doc_id", "toxic").distinct()
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = (toxicity.document_toxicity(spark, folder).filter("not held_out").join(labels, "doc_id")
            .join(langs, "doc_id").filter("toxic = 0").collect())
    for lang in {row["lang"] for row in rows}:
        own = [row for row in rows if row["lang"] == lang]
        assert own[0]["threshold"] == pytest.approx(
            max(0.5, np.quantile([row["score"] for row in own], 0.99)), abs=0.001)


def test_sampled_labels_weigh_as_all_texts_would(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 3)
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, present: (len(texts), present.tolist()))
    labelled = spark.createDataFrame([(i, f"w{i}", int(i % 5 == 0)) for i in range(50)], "doc_id long, text string, toxic int")
    assert toxicity.fit(labelled.drop("toxic"), labelled.drop("text")) == (6, [40, 10])
    whole = toxicity.label_weights(np.array([9000, 1000]), np.array([9000, 1000]))
    sample = toxicity.label_weights(np.array([500, 500]), np.array([9000, 1000]))
    assert sample[0] / sample[1] == pytest.approx(9 * whole[0] / whole[1])


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECE_MODEL)
    for result in (quality.with_quality(none), shingle_join.with_groups(none), shingle_join.without_near_copies(none),
                   personal_data.with_personal_data(none), mixing.mixed(none), licenses.notices(none),
                   token_counts.with_token_counts(none, path), ngram_model.with_scores(none, F.lit(True))):
        assert result.count() == 0
