"""Shared lines in many shards, tiled passages and secrets against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from geospot.llm import credentials, decontaminate, lines
from geospot.llm.words import word_ids


@pytest.mark.parametrize("keys_per_shard, rows_per_task", [(4, 50), (1_000, 7), (1_000, 1_000_000)])
def test_shared_lines_in_any_number_of_shards(spark, keys_per_shard, rows_per_task):
    # Made-up lines: one in every document, fifty in some, and many in one only.
    choose = random.Random(5)
    pool = [f"made-up line number {k} that is long enough to count" for k in range(51)]
    texts = {k: [pool[50], *choose.sample(pool[:50], 5), f"a line of document {k} alone, and long enough too"]
             for k in range(60)}
    table = spark.createDataFrame([(k, "\n".join(some)) for k, some in texts.items()], "doc_id int, text string")
    holders = defaultdict(list)
    for k, some in texts.items():
        for line in some:
            holders[line].append(k)
    want = {k: {lines.line_keys(line, 40)[0] for line in some if len(holders[line]) >= 5 and max(holders[line]) > k}
            for k, some in texts.items()}
    found = lines.lines_to_drop(table, keys_per_shard=keys_per_shard, rows_per_task=rows_per_task).collect()
    assert {row["doc_id"]: {np.array(key, np.int64).tobytes() for key in row["dropped"]} for row in found} == {
        k: keys for k, keys in want.items() if keys}


def plain_tiling(document: list, item: list, shortest: int) -> int:
    """Mark the longest common run, over and over, by comparing all places."""
    document, item, total = list(document), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while i + n < len(item) and j + n < len(document) and item[i + n] == document[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < shortest:
            return total
        item[i:i + n] = [None] * n
        document[j:j + n] = [0] * n
        total += n


def test_tiles_are_those_of_a_plain_search():
    choose = random.Random(3)
    for _ in range(150):
        document, item = ([choose.choice("abc") for _ in range(choose.randrange(40))] for _ in range(2))
        ids = [word_ids([word.encode() for word in words]) for words in (document, item)]
        assert decontaminate.tiled_words(*ids, 3) == plain_tiling(document, item, 3)


def test_items_that_open_alike_and_ids_of_other_types(spark):
    opening = "all of these invented questions open with the same ten words"
    items = [f"{opening} " + " ".join(f"q{k}w{i}" for i in range(12)) for k in range(300)]
    texts = [items[7], opening, items[9] + " " + items[7], None]
    for kind, name in (("int", int), ("string", str)):
        benchmark = spark.createDataFrame([(name(k), text) for k, text in enumerate(items)],
                                          f"item_id {kind}, text string")
        table = spark.createDataFrame([(name(k), text) for k, text in enumerate([*texts, texts[0]])],
                                      f"doc_id {kind}, text string")
        found = {row["doc_id"]: row["item_ids"] for row in decontaminate.flag_contaminated(table, benchmark).collect()}
        assert found == {name(0): [name(7)], name(1): [], name(2): sorted([name(7), name(9)]), name(3): [],
                         name(4): [name(7)]}


def test_strong_secrets_are_those_of_plain_patterns(spark):
    # All credentials here are made up for the test.
    parts = ["token", "PASSWORD", "api_key", "apikey", "=", ":", " ", "\"", "'", "AKIA", "ABCD1234", "0123abcd", "é", "🙂",
             "\n", "x", "longer-Value_12", "-", "deadbeef"]
    choose = random.Random(11)
    texts = {k: "".join(choose.choices(parts, k=choose.randrange(60))) for k in range(400)}
    texts[400] = "0123456789abcdef " * 20_000
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 18), "hex": (r"[0-9a-f]+", 0, 0, 16)}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for row in credentials.find_secrets(table).collect():
        want = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, flags, group, least)) in
                enumerate(patterns.items()) for m in re.finditer(pattern, texts[row["doc_id"]], flags)
                if len(m[group]) >= least]
        assert [(s["start"], s["part"], s["kind"], s["end"]) for s in row["secrets"] if s["strong"]] == sorted(want)
