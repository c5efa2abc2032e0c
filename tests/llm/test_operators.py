"""Each text operator against a brute-force version on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from geospot.llm import (
    credentials,
    decontaminate,
    exact,
    labelled,
    lines,
    minhash,
    pieces,
    quality,
    repeats,
    token_counts,
    toxicity,
)
from geospot.llm.components import components
from geospot.llm.cuckoo import CuckooFilter
from geospot.llm.queries import piece_vocabulary

SCHEMA = "doc_id bigint, text string, lang string, kept boolean, component string, block int"
BLANKS = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sentence(seed: int, n: int, words: int = 400) -> str:
    """Made-up words."""
    choose = random.Random(seed)
    return " ".join(f"w{choose.randrange(words)}é" for _ in range(n))


#: Invented texts: copies, near copies, runs of one word, odd white space, nothing at all.
TEXTS = [
    None, "", " \t ", "One", "one", "two words", "a b c d", sentence(1, 120), sentence(1, 120),
    sentence(1, 120).replace(" ", "\n", 3), sentence(1, 119) + " End", sentence(1, 60) + " " + sentence(2, 60),
    "same " * 90, "x " + "same " * 70, "a b " * 60, "b a " * 50, sentence(3, 3000), "▁ <s> \x00 日本 🙂 \r\n",
    *("A shared line that is long enough to be counted here\n" + sentence(k, 5) for k in range(10, 17)),
]


@pytest.fixture(scope="module")
def rows() -> dict[int, str | None]:
    return {k * 3: text for k, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(k, t, None, None, "x", 1) for k, t in rows.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict[int, dict]:
    return {row["doc_id"]: row.asDict(True) for row in df.collect()}


def test_exact_duplicates(documents, nothing, rows):
    groups = defaultdict(list)
    for k, text in rows.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    for size in (1 << 20, 100):  # the second spills subtrees
        found = by_id(exact.exact_duplicates(documents, size))
        for text, ids in groups.items():
            for k in ids:
                assert found[k] == {"doc_id": k, "keep_id": min(ids), "group_size": len(ids), "kept": k == min(ids),
                                    "text_sha256": hashlib.sha256(text.encode()).hexdigest()}
    assert exact.exact_duplicates(nothing).count() == 0


def test_rows_without_id(spark):
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (5, "a"), (5, "a"), (None, "b")], "doc_id bigint, text string")
    found = Counter(map(tuple, exact.exact_duplicates(odd).select("doc_id", "keep_id", "group_size", "kept").collect()))
    assert found == {(None, 5, 4, False): 2, (5, 5, 4, True): 2, (None, None, 1, True): 1}
    for result in (minhash.near_duplicates(odd), lines.drop_shared_lines(odd), repeats.drop_repeats(odd),
                   credentials.find_secrets(odd)):
        assert result.count() == 5


def test_near_duplicates(documents, nothing, rows):
    sets = {}
    for k, text in rows.items():
        words = lower(text or "").encode().split()
        sets[k] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = by_id(minhash.near_duplicates(documents))
    assert found == {k: {"doc_id": k, "n_shingles": len(sets[k]), "component_id": label[k], "kept": label[k] == k}
                     for k in sets}
    assert minhash.near_duplicates(nothing).count() == 0


def test_rare_shingles_find_every_similar_pair(spark):
    """Copies of copies with single words changed: many are just about similar enough."""
    texts, choose = {0: sentence(5, 80).split()}, random.Random(1)
    for k in range(1, 60):
        texts[k] = list(texts[choose.randrange(k)])
        texts[k][choose.randrange(80)] = f"new{k}"
    sets = {k: {tuple(w[i:i + 3]) for i in range(78)} for k, w in texts.items()}
    expected = {(a, b) for a in sets for b in sets
                if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    table = spark.createDataFrame([(k, k, " ".join(w)) for k, w in texts.items()],
                                  "node bigint, component bigint, text string")
    pairs = minhash.rare_shingle_pairs(table, 85)
    assert {tuple(r) for r in minhash.confirmed(pairs, table, 85).collect()} == expected


def test_corpus_keeps_one_of_each_group(spark):
    """Texts with more and more words appended: some are just similar enough, some just not."""
    texts = {10 * k + more: sentence(k, 100, 10**6) + " " + sentence(k + 50, more, 10**6)
             for k in range(1, 9) for more in (0, 12 + 2 * k)}
    sets = {k: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for k, w in ((k, t.split()) for k, t in texts.items())}
    dropped = {b for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert 0 < len(dropped) < 8
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert set(by_id(corpus_pipeline.one_of_each_group(spark, table, ""))) == set(texts) - dropped


def test_bands_fit_the_similarity():
    assert [minhash.band_rows(percent) for percent in (85, 80)] == [7, 5]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 130)] + [(7, k) for k in range(8, 40)] + [(3, 7), (3, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 100 for k in range(101, 131)} | {k: 3 for k in range(7, 40)}


def test_repeated_passages(documents, nothing, rows):
    words = {k: (text or "").encode().split() for k, text in rows.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = by_id(repeats.drop_repeats(documents))
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert found[k] == {"doc_id": k, "text": kept, "n_words": len(w), "n_removed": len(gone)}
    assert repeats.drop_repeats(nothing).count() == 0


def test_equal_windows_get_equal_names():
    """Few different words make runs and periods, the hardest case."""
    choose = np.random.default_rng(0)
    for letters in (1, 2, 3, 50):
        ids = choose.integers(1, letters + 1, 3000).astype(np.uint64)
        ids[1000:1400] = ids[2000:2400]
        ids[500:600] = 1
        names, _ = repeats.anchors(ids, 35)
        under = {}
        for k, name in enumerate(names):
            assert under.setdefault(ids[k:k + 35].tobytes(), name) == name


def test_lines(documents, nothing, rows):
    holders = defaultdict(set)
    for k, text in rows.items():
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANKS))].add(k)
    found = by_id(lines.drop_shared_lines(documents))
    for k, text in rows.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key := lower(x.strip(BLANKS))) < 40 or len(holders[key]) < 5
                or max(holders[key]) == k]
        assert found[k] == {"doc_id": k, "text": "\n".join(kept), "n_lines": len(all_lines),
                            "n_dropped": len(all_lines) - len(kept)}
    assert sum(row["n_dropped"] for row in found.values()) == 6
    assert lines.drop_shared_lines(nothing).count() == 0


def test_lines_are_reversible(documents, spark):
    before = lines.references(documents)
    few = documents.where("doc_id >= 66")
    after = lines.with_documents(before, deleted=few)
    assert lines.shared_lines(before).count() == 1
    assert lines.shared_lines(after).count() == 0
    again = lines.with_documents(after, added=few)
    assert sorted(again.collect()) == sorted(before.collect())
    filters = lines.build_filters(lines.shared_lines(before), 1)
    emptied = lines.update_filters(filters, lines.shared_lines(before), lines.shared_lines(after), 1)
    assert not np.frombuffer(emptied.first()["filter"], np.uint16).any()


def test_cuckoo_filter():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 6000).astype(np.uint64)
    held = CuckooFilter.from_bytes(CuckooFilter.of(keys[:3000]).to_bytes())
    assert held.contains(keys[:3000]).all()
    assert held.contains(keys[3000:]).mean() < 0.01
    assert all(held.delete(key) for key in keys[:3000])
    assert not held.table.any()


def test_benchmark_passages_in_any_order(spark, documents, nothing):
    item = [f"b{k}" for k in range(30)]
    texts = {1: "x " * 9 + " ".join(item).upper() + " y", 2: " ".join(item[15:] + ["z"] + item[:15]),
             3: " ".join(item[:10]), 4: " ".join(item[::-1]), 5: None, 6: ""}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(8, " ".join(item), 1), (9, None, 1), (10, "b1 b2", 1), (11, "", 1)],
                                      "item_id bigint, text string, coverage int")
    found = by_id(decontaminate.flag_contaminated(table, benchmark))
    assert [k for k, row in found.items() if row["contaminated"]] and len(found) == 6
    assert {k: (row["item_ids"], row["coverage"]) for k, row in found.items() if row["contaminated"]} == {
        1: ([8], 1.0), 2: ([8], 1.0)}
    assert not decontaminate.flag_contaminated(documents, benchmark.limit(0)).where("contaminated").count()
    assert decontaminate.flag_contaminated(nothing, benchmark).count() == 0


def test_pieces_and_token_counts(documents, nothing, rows):
    vocabulary = piece_vocabulary()
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = by_id(pieces.encode_documents(documents, vocabulary))
    assert all(row["lossless"] for row in encoded.values()) and len(encoded) == len(rows)
    # SentencePiece takes the mark that stands for a space in its pieces for a space.
    plain = {k: text or "" for k, text in rows.items() if "▁" not in (text or "")}
    assert {k: encoded[k]["piece_ids"] for k in plain} == {k: model.encode(text) for k, text in plain.items()}
    counts = by_id(token_counts.count_tokens(documents, vocabulary, 50))
    for k, text in rows.items():
        text = text or ""
        fits = counts[k]["chars_in_limit"]
        assert counts[k]["n_tokens"] == len(model.encode(text))
        assert counts[k]["n_bytes"] == len(text.encode())
        assert len(model.encode(text[:fits])) <= 50 and (fits == len(text) or len(model.encode(text[:fits + 1])) > 50)
    assert pieces.encode_documents(nothing, vocabulary).count() == 0


def test_pieces_are_those_of_the_vocabulary():
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = pieces.Encoder(piece_vocabulary())
    for text in ("a thousand houses, and more", "  two  spaces\n\n\tTab", "日本語 🙂🙂 naïve x² .", "=" * 70 + "aaaaaaa", "\x00 <s> </s>"):
        assert encoder.encode(text).tolist() == model.encode(text)


def test_best_pairs_merge_first():
    vocabulary = pieces.Vocabulary("x", dict(a=0, b=1, ab=2, abc=3, c=4, bc=5),
                                   dict(a=-1.0, b=-1.0, ab=-3.0, abc=-9.0, c=-4.0, bc=-2.0), list(range(100, 356)))
    encoder = pieces.Encoder(vocabulary)
    assert np.frombuffer(encoder["abcx"], np.int32).tolist() == [3, 100 + ord("x")]
    assert np.frombuffer(encoder["aabbc"], np.int32).tolist() == [0, 2, 5]


def test_secrets(spark, nothing):
    # All credentials here are made up for the test.
    key = "AKIA" + "ABCDEFGH12345678"
    texts = {
        1: f"é {key} and 0123456789abcdef0 PassWord: 'abcdefghijkl'", 2: "token=short1", 3: None, 4: "",
        5: f"{key} token=short1 https://db.example.org/x", 6: f"{key}{' ' * 2000}token=short1",
        7: 'token="secret":"abcdefghijklmnop"',
    }
    found = by_id(credentials.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")))
    spans = {k: [(s["kind"], texts[k][s["start"]:s["end"]]) for s in row["secrets"]] for k, row in found.items()}
    assert spans == {
        1: [("access", key), ("hex", "0123456789abcdef0"), ("assign", "PassWord: 'abcdefghijkl")], 2: [], 3: [], 4: [],
        5: [("access", key), ("short_secret", "token=short1"), ("endpoint", "https://db.example.org/x")],
        6: [("access", key)], 7: [],
    }
    assert credentials.find_secrets(nothing).count() == 0
    without_id = spark.createDataFrame([(None, texts[5])], "doc_id bigint, text string")
    assert by_id(credentials.find_secrets(without_id))[None]["secrets"] == found[5]["secrets"]


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_on_held_out_texts(spark, kind):
    """Bad texts shout, toxic ones hold made-up insults whose endings were never seen."""
    def text(k: int, bad: bool) -> str:
        words = sentence(k, 60, 50).split()
        if bad and kind == "quality":
            return " ".join(w.upper() + "!!" for w in words)
        return " ".join(words + [f"grumblesnark{k}"] * (3 if bad else 0))

    table = spark.createDataFrame([(k, text(k, k % 3 == 0), 1) for k in range(900)] + [(900, None, 1), (901, "", 1)],
                                  "doc_id bigint, text string, score int")
    labels = spark.createDataFrame(
        [(k, int(k % 3 > 0), int(k % 3 == 0)) for k in range(900)] + [(901, None, None), (5, 1, 0)],
        "doc_id bigint, quality int, toxic int")
    known = labels.where(~labelled.held_out(labels["doc_id"]))
    if kind == "quality":
        model = quality.fit_quality(table, known)
        scores = by_id(table.select("doc_id", quality.quality_score(table["text"], model).alias("score")))
    else:
        scores = by_id(toxicity.score_toxicity(table, toxicity.fit_toxicity(table, known)))
    held = [r["doc_id"] for r in table.where(labelled.held_out(table["doc_id"])).collect() if r["doc_id"] < 900]
    right = [(scores[k]["score"] >= 0.5) == ((k % 3 == 0) == (kind == "toxic")) for k in held]
    assert np.mean(right) > 0.95
    assert all(0 <= row["score"] <= 1 for row in scores.values()) and len(scores) == 902
    # Without labels nothing is known.
    fit = quality.fit_quality if kind == "quality" else toxicity.fit_toxicity
    assert fit(table, labels.limit(0)).offset == 0


def rude(seed: int, insults: int) -> str:
    """A made-up text with some invented swear words in it, spelled in different ways."""
    choose = random.Random(seed)
    text = sentence(seed, 150).split()
    for _ in range(insults):
        text[choose.randrange(150)] = choose.choice(["gromblik", "Zarfnod", "plimquat"]) + choose.choice(["", "", "s", "!!", "y"])
    return " ".join(text)


def test_toxicity_learns_from_few_labels_alike_for_any_partitioning(spark):
    """Twenty toxic texts among two hundred, each with three bad words in 150."""
    texts = {k: rude(k, 3 if k % 11 == 0 else 0) for k in range(660)}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    known = spark.createDataFrame([(k, int(k % 11 == 0)) for k in range(220)], "doc_id bigint, toxic int")
    scores = [dict(toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, known)).collect())
              for rows in (table.repartition(1), table.repartition(7))]
    assert scores[0] == scores[1]
    new = [(k % 11 == 0, scores[0][k] >= 0.7) for k in range(220, 660)]
    assert sum(toxic and found for toxic, found in new) >= 36  # of 40
    assert sum(found and not toxic for toxic, found in new) <= 4
