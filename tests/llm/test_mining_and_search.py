"""Phrase mining, lexical ranking and shingle near-duplicates against brute force on small tables.

All texts are made up for these tests. The tables hold nulls, empty texts, repeated rows, a long text
and extra columns whose names the results also use.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowwarden.llm import minhash, phrases, ranking

SCHEMA = "doc_id long, text string, lang string, score double, rank int, node string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed: int, count: int, vocabulary: int = 40) -> str:
    rng = random.Random(seed)
    marks = [" "] * 12 + [", ", ". ", "\n", "\t", "  "]
    return "".join(f"{rng.choice(['w', 'W', 'é'])}{int(rng.paretovariate(0.8)) % vocabulary}{rng.choice(marks)}" for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    found = [(k, prose(k, 30 + 7 * k), ("en", "de", None)[k % 3]) for k in range(1, 25)]
    found += [(30, None, "en"), (31, "", "en"), (32, " \t\n", None), (33, "?! ...", "de"), (34, "w1 w2 " * 5_000, "de"),
              (35, prose(3, 51), "en"), (None, prose(5, 40), "en")]
    return found + found[:2]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 0.5, 7, "x") for r in rows], SCHEMA).repartition(3)


def collected(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def expected_phrases(rows, threshold, best):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered(text)):
            own = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(own)
            for length in range(1, 5):
                counts[lang or "und"].update(tuple(own[k:k + length]) for k in range(len(own) - length + 1))
    out = []
    for lang, times in counts.items():
        found = [p for p, a in times.items() if a >= threshold and len(p) > 1]
        inside = {p[s:s + n] for p in found for n in range(2, len(p)) for s in range(len(p) - n + 1)
                  if 100 * times[p] >= 80 * times[p[s:s + n]]}
        scored = []
        for p in set(found) - inside:
            score, k = min((2_000_000 * times[p] // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -times[p], " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_match_brute_force(documents, rows, shards):
    found = collected(phrases.mine_phrases(documents, threshold=4, best=50, shards=shards))
    assert found == expected_phrases(rows, 4, 50)
    assert {r[0] for r in found} == {"en", "de", "und"} and {len(r[2].split()) for r in found} == {2, 3, 4}


def test_the_same_word_counts_apart_in_two_languages(spark):
    made = spark.createDataFrame([(1, "de en " * 9, "en"), (2, "en de " * 5, "de")], "doc_id long, text string, lang string")
    found = phrases.mine_phrases(made, threshold=5)
    assert {(r["lang"], r["phrase"], r["a"], r["l"], r["r"], r["n"]) for r in found.collect()} >= {
        ("en", "de en de en", 8, 9, 9, 18), ("de", "en de", 5, 5, 5, 10)}


def expected_ranks(rows, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
    found = [(key, Counter(terms(text))) for key, text, _ in rows]
    documents = sum(1 for _, c in found if c)
    length = sum(sum(c.values()) for _, c in found)
    holders = Counter(t for _, c in found for t in c)
    out = []
    for item, text in queries.items():
        scored = []
        for key, own in found:
            n = sum(own.values())
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * (75 + 25 * n * documents // length)))
                        for t in terms(text) if t in own)
            if score and key is not None:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_ranks_match_brute_force(spark, documents, rows, monkeypatch):
    queries = {1: "w1 W2, w2 é3!", 2: prose(3, 25), 3: "nowhere", 4: "w39", 5: "w1-w1"}
    items = [*queries.items(), (1, queries[1]), (6, None), (7, ""), (None, "w1")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = expected_ranks(rows, queries, 5)
    assert collected(ranking.rank_documents(documents, asked, k=5)) == expected
    monkeypatch.setattr(ranking, "BLOCK", 20)  # one pass for every one or two queries
    assert collected(ranking.rank_documents(documents, asked, k=5)) == expected


def test_search_skips_documents_that_cannot_win():
    size = 5_000
    index = ranking.ImpactIndex(*(ranking.np.array(c) for c in zip(*[(t, d, 1 + (d * 7 + t) % 50 + 1_000 * (d % 977 == 5))
                                                                     for t in range(3) for d in range(t, size, t + 1)])), size, 3)
    lists, repeats = ranking.np.arange(3), ranking.np.array([1, 2, 1])
    scores = ranking.np.zeros(size, int)
    ranking.np.add.at(scores, index.documents, index.impacts * repeats[index.keys // size])
    found, own = index.search(lists, repeats, 4, 1)
    assert len(found) < size / 10 and sorted(own)[-4:] == sorted(scores)[-4:]
    assert (scores[found] == own).all()


def expected_components(rows, percent):
    sets = {}
    for key, text, _ in rows:
        own = re.findall(r"[^ \t-\r]+", lowered(text))
        sets[key] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    component = {k: k for k in sets}
    keys = sorted(k for k in sets if k is not None and sets[k])
    for a in keys:
        for b in keys:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return sorted(((k, len(sets[k]), component[k], k is None or component[k] == k) for k, _, _ in rows), key=str)


@pytest.mark.parametrize("crowd, tile", [(minhash.CROWD, minhash.TILE), (3, 4)])
def test_shingle_components_match_brute_force(spark, rows, monkeypatch, crowd, tile):
    monkeypatch.setattr(minhash, "CROWD", crowd)
    monkeypatch.setattr(minhash, "TILE", tile)
    origin = [f"t{k}" for k in range(140)]
    # copies with one changed word each: all are near the first text, but not all near one another
    copies = [(100 + k, " ".join([*origin[:5 * k], "new", *origin[5 * k + 1:]]), "en") for k in range(1, 25)]
    made = [*rows, (100, " ".join(origin).upper(), "en"), *copies, (140, copies[3][1], "en"), (141, "w1 w2", "en"), (142, "W1\nw2", "en")]
    table = spark.createDataFrame([(*r, 0.5, 7, "x") for r in made], SCHEMA).repartition(5)
    found = collected(minhash.near_duplicates(table))
    assert found == expected_components(made, 85)
    assert {r[2] for r in found if r[0] and r[0] in range(100, 141)} == {100}


def test_few_pairs_at_the_similarity_are_dropped_early():
    needed = minhash.least_matches(85)
    rng = minhash.np.random.default_rng(1)
    agree = rng.random((100_000, minhash.LANES)) < 0.85
    totals = agree.reshape(len(agree), -1, minhash.BATCH).sum(axis=2).cumsum(axis=1)
    assert (totals >= needed).all(axis=1).mean() > 0.9999 and needed[-1] > 0.6 * minhash.LANES


def test_empty_tables_give_empty_results(spark, documents):
    empty = spark.createDataFrame([], SCHEMA)
    asked = documents.select(F.col("doc_id").alias("item_id"), "text")
    assert phrases.mine_phrases(empty).count() == 0
    assert minhash.near_duplicates(empty).count() == 0
    assert ranking.rank_documents(empty, asked).count() == 0
    assert ranking.rank_documents(documents, asked.limit(0)).count() == 0
