"""Search, manifest and shards against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geospot.llm import manifest, search, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, place int, score int"


def make(spark, rows):
    """Documents from (id, text, source) with columns whose names the operators use, too."""
    return spark.createDataFrame(
        [(k, text, None if k == 3 else "en", source, k and k * 7, "x", 1, 2) for k, text, source in rows], SCHEMA).repartition(3)


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# --- search ---------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def searched(docs, items, k):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(map(small, TERM.findall(text or "")))) for doc_id, text, _ in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scored = []
        for (doc_id, c), length in zip(counts, lengths):
            score = 0
            for term in map(small, TERM.findall(text or "")):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                    longer = 100 - 75 + 75 * length * n // total
                    score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * longer))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if none else doc_id, -score)
                for rank, (score, none, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def invented(seed, n, words=60):
    choose = random.Random(seed)
    return " ".join(f"W{int(choose.random() ** 2 * words)}é" for _ in range(n))


SEARCHED = [
    (None, invented(1, 30), "s"), (0, None, "s"), (1, "", "s"), (2, " -- \x7f ", "s"), (3, invented(2, 4000), "s"),
    *((k, invented(k, 5 + k % 40), "s") for k in range(4, 150)),
    *((k, invented(5, 25), "s") for k in range(200, 230)), (4, invented(4, 9), "s"),
]
ASKED = [(0, invented(5, 25)), (0, invented(5, 25)), (1, None), (2, "unknown words"), (3, ""), (None, invented(9, 12)),
         (4, " ".join(f"w{k}É" for k in range(50)) + " " + invented(11, 90)), (5, "w1é w1é W1é,w2é")]


@pytest.mark.parametrize("k", [1, 10, 500])
@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_search_equals_scoring_everything(spark, k, kind):
    docs = make(spark, SEARCHED).withColumn("doc_id", F.col("doc_id").cast(kind))
    items = spark.createDataFrame(ASKED, f"item_id {kind}, text string")
    found = search.search(docs, items, k)
    assert found.schema["doc_id"].dataType.simpleString() == kind
    assert sorted(map(tuple, found.collect()), key=repr) == searched(SEARCHED, ASKED, k)


def test_search_in_several_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 300)
    found = search.search(make(spark, SEARCHED), spark.createDataFrame(ASKED, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == searched(SEARCHED, ASKED, 10)


def test_search_skips_masks_that_cannot_win(spark, monkeypatch):
    """One document holds all of the item's rare words, the others only a common one."""
    docs = [(k, "common", "s") for k in range(500)] + [(500, "common rare1 rare2 rare3", "s")]
    batch = search.postings(make(spark, docs).coalesce(1), {b"common": 0, b"rare1": 1, b"rare2": 2, b"rare3": 3})
    block = search.Block(batch.toArrow().combine_chunks().to_batches()[0], 501, 504)
    weights = search.weights_of({0: 501, 1: 1, 2: 1, 3: 1}, 501, 4)
    looked = []
    monkeypatch.setattr(search, "ranges", lambda a, b, f=search.ranges: looked.append(f(a, b)) or looked[-1])
    assert [doc_id for _, doc_id in block.best(search.np.arange(4), weights, weights, 1, 1)] == [500]
    assert len(looked[0]) == 1 and len(looked) == 2


@pytest.mark.parametrize("docs, items", [([], ASKED), (SEARCHED, [])])
def test_search_without_rows(spark, docs, items):
    found = search.search(make(spark, docs), spark.createDataFrame(items, "item_id bigint, text string"))
    assert found.count() == 0


# --- manifest -------------------------------------------------------------------------


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes):
    """The root over some nodes, and the runs that each node is part of on its way up."""
    ways, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[at:at + 16] for at in range(0, len(nodes), 16)]
        for k, way in enumerate(ways):
            way.append((runs[place[k] // 16], place[k] % 16))
            place[k] //= 16
        nodes = [digest(*run) for run in runs]
    return nodes[0], ways


def verified(rows):
    """The manifest of (doc_id, source, lang, n_chars, text) rows, computed node by node."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))) for s in order}
    below = {s: climbed([leaf(*row) for row in tree]) for s, tree in trees.items()}
    root, upper = climbed([below[s][0] for s in order])
    out = []
    for s, way_up in zip(order, upper):
        for row, way in zip(trees[s], below[s][1]):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            node, siblings = leaf(*row[:4], small(row[4]) if changed else row[4]), []
            for run, at in way + way_up:
                siblings += run[:at] + run[at + 1:]
                node = digest(*run[:at], node, *run[at + 1:])
            out.append((row[0], leaf(*row), below[s][0], root, digest(*siblings), node, node == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17, None: 1, "": 2}, {"hot": 600, "é": 16, "Z": 1, None: 257, "z": 30},
    {f"s{k}": 1 + k % 3 for k in range(40)},
])
def test_manifest_equals_a_tree_built_node_by_node(spark, sizes):
    ids = itertools.count(1)
    rows = [(next(ids), random.Random(k).choice([None, "", "Some Text é", f"text {k}", f"Text {k}"]), source)
            for source, n in sizes.items() for k in range(n)]
    docs = make(spark, rows)
    expected = verified([(k, source, None if k == 3 else "en", k * 7, text) for k, text, source in rows])
    assert sorted(map(tuple, manifest.manifest(docs).collect()), key=repr) == expected


def test_manifest_with_repeated_and_missing_ids(spark):
    rows = [(None, "Text", "s")] * 20 + [(7, "One", "s"), (7, "Two", "s"), (7, "One", "s")]
    found = manifest.manifest(make(spark, rows)).collect()
    assert sorted(map(tuple, found), key=repr) == verified(
        [(k, s, "en", k and k * 7, text) for k, text, s in rows])


def test_manifest_of_nothing(spark):
    assert manifest.manifest(make(spark, [])).count() == 0


# --- shards ---------------------------------------------------------------------------

ROWS = [(k, None if k % 50 == 0 else f"Tëxt {k % 90}", "s") for k in range(3000)]


def test_shards_have_gapless_slots_and_true_sizes(spark):
    tree = sharding.balanced(8)
    rows = ROWS + [(None, "a", "s"), (None, None, "s"), (5, "Tëxt 5", "s")]
    found = sharding.shard_documents(make(spark, rows), tree).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t, _ in rows)
    slots, shard_of = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        shard_of[row["doc_id"]].add(row["shard"])
        assert row["grown_shard"] is None
    assert set(slots) == set(range(8))
    assert all(sorted(some) == list(range(len(some))) for some in slots.values())
    assert all(len(shards) == 1 for shards in shard_of.values())
    assert all(300 < len(some) < 450 for some in slots.values())


def test_one_more_shard_takes_documents_only_into_itself(spark):
    tree = sharding.balanced(8)
    found = sharding.shard_documents(make(spark, ROWS), tree, sharding.extended(tree, 8)).collect()
    moved = [row for row in found if row["shard"] != row["grown_shard"]]
    assert {row["grown_shard"] for row in moved} == {8}
    assert 230 < len(moved) < 440
    assert len({row["shard"] for row in moved}) == 8


def test_documents_move_only_in_the_subtree_whose_weights_change(spark):
    def tree(weight):
        racks = [sharding.Node(f"rack-{r}", 2, tuple(
            sharding.Node(f"shard-{2 * r + s}", weight if (r, s) == (1, 0) else 1, shard=2 * r + s) for s in (0, 1)))
            for r in range(4)]
        return sharding.Node("all", 8, (sharding.Node("region-0", 4, tuple(racks[:2])),
                                        sharding.Node("region-1", 4, tuple(racks[2:]))))

    found = sharding.shard_documents(make(spark, ROWS), tree(1), tree(3)).collect()
    moved = {(row["shard"], row["grown_shard"]) for row in found if row["shard"] != row["grown_shard"]}
    assert moved == {(3, 2)}
    # A shard of weight 0 is empty.
    assert 2 not in {row["grown_shard"] for row in sharding.shard_documents(make(spark, ROWS), tree(1), tree(0)).collect()}


@pytest.mark.parametrize("shards", [1, 3, 5, 8, 13])
def test_every_shard_of_a_balanced_tree_is_used(spark, shards):
    found = sharding.shard_documents(make(spark, ROWS), sharding.balanced(shards)).groupBy("shard").count().collect()
    assert sorted(row["shard"] for row in found) == list(range(shards))


def test_shards_of_nothing(spark):
    assert sharding.shard_documents(make(spark, []), sharding.balanced(8)).count() == 0
