"""The corpus operators on small tables that the tests build, odd rows included.

All texts are made up. ``ODD`` holds a null, an empty text, white space, a repeated row, marks only
and a very long text; its extra columns carry names that the results also use.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from flowwarden.llm import (decontamination, language, packing, quality, scoring, similarity, simhash, substrings,
                            toxicity, warc)
from flowwarden.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, score double, n_words string, label int"


def prose(seed: int, count: int, syllables: str = "ka lo mi ren tu sa vor el din po") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    passage = prose(900, 30)
    rows = {k: prose(k, 60) for k in range(1, 25)}
    rows[30] = rows[3]                                              # an exact copy
    rows[31] = rows[4].replace(" ", "\n\t", 3) + " more"            # a near copy
    rows[32] = f"{prose(40, 20)} {passage} {prose(41, 20)}"
    rows[33] = f"{prose(42, 9)}  {passage}"
    rows |= {50: None, 51: "", 52: " \t\n", 53: "?! ...", 54: "la " * 30_000}
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "xx", 0.5, "7", k % 2) for k, t in texts.items()]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_components_match_brute_force(documents, empty, texts):
    def expected(text):
        parts = [w.lower() for w in (text or "").encode().split()]
        shingles = [b" ".join(parts[k:k + 4]) for k in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {k: expected(t) for k, t in texts.items()}
    reach = {k: k for k in prints}
    for _ in prints:
        reach = {k: min(reach[j] for j in prints if (prints[k] ^ prints[j]).bit_count() <= 4) for k in prints}
    got = simhash.near_duplicates(documents, shingle=4, radius=4).collect()
    assert len(got) == len(texts) + 1
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        k: (f"{prints[k]:016x}", reach[k]) for k in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_large_shards_are_split_without_losing_links(spark):
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 62)
    near = {int(centre) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (60, 2))}
    nodes = spark.createDataFrame([(v, k) for k, v in enumerate(sorted(near))], "fingerprint long, node long")
    links = {(r["a"], r["b"]) for r in simhash.link_fingerprints(nodes, 4, shard=10).collect()}
    reach = {0}
    while more := {x for link in links if reach & {*link} for x in link} - reach:
        reach |= more
    assert reach == set(range(len(near)))


def test_repeated_passages_match_brute_force(documents, empty, texts):
    parts = {k: (t or "").encode().split() for k, t in texts.items()}
    first = {}
    for k in sorted(parts):
        for at in range(len(parts[k]) - 12):
            first.setdefault(tuple(parts[k][at:at + 13]), k)
    expected = {}
    for k, own in parts.items():
        gone = {i for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < k for i in range(at, at + 13)}
        expected[k] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    got = substrings.remove_repeats(documents, window=13).collect()
    assert len(got) == len(texts) + 1
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == expected
    assert expected[33][1] == 30 and expected[30][1] == 60
    assert substrings.remove_repeats(empty).count() == 0


def test_passages_of_many_documents_are_found_however_these_are_spread(spark):
    passages = [prose(k, 13) for k in range(600, 610)]
    text = lambda k: " ".join(f"{p} own{k}" for p in passages)
    edges = [0, 1, *range(30, 301, 30)]  # the first document is alone in its partition
    parts = [[(k, text(k)) for k in range(a, b)] for a, b in zip(edges, edges[1:])]
    rows = spark.sparkContext.parallelize(parts, len(parts)).flatMap(lambda part: part)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = {r["doc_id"]: r["n_removed"] for r in substrings.remove_repeats(table).collect()}
    finally:
        spark.conf.set(merging, before)
    assert got == {k: 130 if k else 0 for k in range(300)}


def test_only_documents_made_up_of_repeated_passages_go(spark):
    texts = {1: prose(1, 20), 2: prose(1, 20), 3: None, 4: "", 5: " \n", 6: f"{prose(1, 20)} more"}
    docs = spark.createDataFrame([(k, t, "xx", "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: texts[1], 3: "", 4: "", 5: "", 6: "more"}


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark, documents, empty):
    item = prose(77, 25)
    edited = item.upper().replace(" ", ", ", 4)[:-3] + "xyz"
    leaking = spark.createDataFrame([(100, f"{prose(1, 30)} {edited} {prose(2, 30)}"), (101, prose(5, 80)), (102, None)],
                                    "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id int, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(leaking, benchmark).collect()] == [(100, 1)]
    assert decontamination.find_leaks(documents, benchmark).count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_sequences_are_full_and_hold_every_token_once(documents, empty, texts):
    from tokenizers import Tokenizer

    from flowwarden.llm.tokens import tokenizer_path

    whole = Tokenizer.from_file(tokenizer_path())
    expected = {k: whole.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts.items()}
    got = packing.pack_documents(documents, capacity=256).toPandas()
    for k, pieces in got[got["doc_id"] != 1].groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == expected[k]
    lengths = got.groupby("sequence_id")["length"].sum()
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths) and lengths.max() == 256
    assert packing.pack_documents(empty).count() == 0


def test_words_with_rare_white_space_and_special_tokens_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    from flowwarden.llm.tokens import WordIds, tokenizer_path

    # made-up texts with special tokens written out, hard spaces and control characters
    odd = ["a\u00a0b", "\u00a0", "10\u00a0%, caf\u00e9\u00a0\u00bd", "a\u0085b", "a\u3000b\u2009c", "x\x1cy \x00 1\x7f",
           "end<|endoftext|>Start <|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext|><|endoftext|>\u00a0!"]
    whole = Tokenizer.from_file(tokenizer_path())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(tokenizer_path()).encode(odd)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_uncut_items_get_more_windows_when_they_do_not_fit():
    packed = packing.pack_whole([60, 60, 60], capacity=100)
    assert sorted(map(len, packed)) == [1, 1, 1]


def test_archives_round_trip_with_magic_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to mislead the reader
    html = {1: inner * 3, 2: "x" * 200, 3: "x" * 200, 4: None, 5: "é" * 99 + "\r\n", 6: "", 7: "WARC/1.1\r\n", 8: "x"}
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", v) for k, v in html.items()], "page_id long, url string, html string")
    warc.write_archive(pages, path := fresh_dir(spark, "test-archives"))
    got = {r["record_id"]: (r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to"] or None)
           for r in warc.read_archive(spark, path).collect()}
    raw = {k: (v or "").encode() for k, v in html.items()}
    assert got == {str(k): ("revisit" if k == 3 else "response", len(v), hashlib.sha256(v).hexdigest(), "2" if k == 3 else None)
                   for k, v in raw.items()}


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {k: rng.normal(size=8).round(1) for k in range(120)}
    vectors[60] = vectors[40]  # ties
    rows = [(k, v.tolist()) for k, v in vectors.items()] + [(500, None), (501, [float("nan")] * 8), (502, [None] * 8), (503, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = similarity.top_products(table, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {k: np.floor(64 * v).astype(int) for k, v in vectors.items()}
    expected = set()
    for q in range(0, 120, 20):
        best = sorted((-int(whole[q] @ whole[c]), c) for c in whole if c != q)[:5]
        expected |= {(q, rank, c, -score) for rank, (score, c) in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got} == expected


def test_languages_are_told_apart(spark, documents, empty):
    sounds = {"aa": "ka lo mi ren tu", "bb": "sch pf ung keit ber"}
    rows = [(k, prose(k, 20, sounds[n]), n) for k in range(60) for n in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.filter("doc_id < 40"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(table, model).collect()}
    assert all(got[k] == n for k, _, n in rows if k >= 40)
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(documents, model).collect()}
    assert all(odd[k] == ("und", 0.0) for k in (50, 51, 52, 53))
    assert language.identify_languages(empty, language.fit_languages(empty)).count() == 0


def test_quality_and_toxicity_separate_held_out_documents(spark, documents):
    rows = [(k, prose(k, 40) if k % 2 else " | ".join(prose(k, 40).split()), k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.filter("doc_id < 150"))
    got = {r["doc_id"]: r["predicted"] for r in quality.score_quality(table, model).collect()}
    assert np.mean([got[k] == y for k, _, y in rows if k >= 150]) > 0.9
    assert quality.score_quality(documents, model).filter("score BETWEEN 0 AND 1").count() == documents.count()
    insults = ("grumblehead", "nastybrain")  # invented insults
    rows = [(k, f"{prose(k, 20)} {insults[k % 2] + '! ' if k % 4 < 2 else ''}{prose(k + 500, 20)}", int(k % 4 < 2)) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.filter("doc_id < 150"))
    got = {r["doc_id"]: r for r in toxicity.tag_toxicity(table, model).collect()}
    assert np.mean([got[k]["predicted"] == y for k, _, y in rows if k >= 150]) > 0.9
    span = got[160]["spans"][0]
    assert rows[160][1][span["start"]:span["end"]] in insults
    assert toxicity.tag_toxicity(documents, model).filter("score BETWEEN 0 AND 1").count() == documents.count()


def test_models_can_be_fitted_on_empty_tables(empty):
    unlabelled = empty.select("doc_id", "text", F.lit(None).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    assert quality.score_quality(empty, quality.fit_quality(unlabelled)).count() == 0
    assert toxicity.tag_toxicity(empty, toxicity.fit_toxicity(unlabelled)).count() == 0
    assert scoring.score_documents(empty, F.lit(True), steps=1).count() == 0
    assert similarity.top_products(empty.select(F.col("doc_id").alias("vec_id"), F.array("score").alias("embedding")), F.lit(True)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words_only(spark):
    items = [(1, "Who won in 1966?"), (2, "x + y"), (3, "?!"), (4, None), (5, "Who won")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = [(1, "who won, in 1966"), (2, "They asked: Who WON in 1966? Then X-Y."), (3, "who won in 19667 or who won in 1965"),
            (4, "xx y and x yy"), (5, "whowon in 1966"), (6, "a who won in 196"), (7, None), (8, "x y"), (8, "x y")]
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"], r["end"]) for r in got) == [
        (1, 1, 0, 15), (1, 5, 0, 7), (2, 1, 0, 26), (2, 2, 0, 35), (2, 5, 0, 18), (3, 5, 0, 7), (6, 5, 0, 9), (8, 2, 0, 3), (8, 2, 0, 3)]


def test_windows_of_a_stretch_are_those_of_a_whole_text():
    from flowwarden.llm.attention import PAD, REACH, START, blocks_of, windows_within

    for size in range(1, 40):
        text = np.arange(2, 2 + size)
        inputs, targets = blocks_of([text])
        seen, asked = windows_within(np.concatenate([np.full(REACH, PAD), [START], text]))
        assert (asked == targets[1:]).all()
        shown = np.hstack([inputs[:-1], inputs[1:]])
        assert (seen[:, :REACH + 1] == shown[:, :REACH + 1]).all() and (seen[:-1] == shown[:-1]).all()


def test_the_language_model_learns_from_documents_outside_its_first_sample(spark):
    sample = [prose(k, 60) for k in range(20)]
    others = [prose(k, 60, "gra wee pli ost umm") for k in range(100, 160)]  # words that the sample lacks
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    path = scoring.tokenizer_path()
    ids = np.unique(np.frombuffer(b"".join(scoring.word_tokenizer(path).encode(others)), "<u4"))
    first = scoring.first_model(table(sample), 100, 30, path, ids)
    more = scoring.learn_everywhere(table(sample + others), first, 1)
    unseen = [prose(k, 60, "gra wee pli ost umm") for k in range(200, 210)]
    assert more.score(unseen).sum() > first.score(unseen).sum() + 10
    parts = list(scoring.stretches(iter(sample), first, 1))
    assert sum(len(p) for p in parts) == sum(len(n) for n in first.encode(sample)) + (scoring.REACH + 1) * len(sample)


def test_word_counts_are_exact_and_the_model_is_a_distribution(documents, texts):
    got = {r["doc_id"]: r for r in scoring.score_documents(documents, F.col("doc_id") % 3 != 0, steps=20).collect()}
    tokens = {k: [w.lower() for w in (t or "").encode().split()] + [None] for k, t in texts.items()}
    training = [w for k in [*texts, next(iter(texts))] if k % 3 for w in tokens[k]]
    counts = {w: 0 for w in training}
    for w in training:
        counts[w] += 1
    for k, own in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(training) + len(counts) + 1)) for w in own)
        assert got[k]["base_score"] == pytest.approx(base)
        assert (got[k]["n_tokens"], got[k]["n_known"]) == (len(own), sum(w in counts for w in own))
        assert got[k]["score"] < 0
    from flowwarden.llm.attention import AttentionModel

    model = AttentionModel(60)
    total = sum(np.exp(model.log_probabilities([np.array([5, 9, n])])[-1]) for n in range(60) if n)
    assert total == pytest.approx(1, abs=0.05)  # all numbers but the one for "nothing"


def test_every_word_of_a_long_text_is_learned_from():
    from flowwarden.llm.attention import PAD, windows_within

    model = scoring.TextModel(np.arange(scoring.ALL_IDS), None, scoring.tokenizer_path())
    long = [prose(1, 700), prose(2, 3 * scoring.STRETCH), "", prose(3, 5)]
    asked = np.concatenate([windows_within(part)[1].ravel() for part in scoring.stretches(iter(long), model)])
    assert np.array_equal(asked[asked != PAD], np.concatenate(model.encode(long)))
