"""Corpus operators against brute force, on small documents made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantfold.llm import jaccard
from quantfold.llm.cleaning import clean_lines
from quantfold.llm.decontamination import benchmark_matches
from quantfold.llm.jaccard import judged, may_be_similar, signatures, similarity_groups
from quantfold.llm.quality import train, with_scores
from quantfold.llm.repeats import repeated_spans, without_repeats
from quantfold.llm.sharding import minimax_shards
from quantfold.llm.suffixes import suffix_array
from quantfold.llm.surrogates import with_surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    """Random prose with copies, edits, shared passages and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghinorst", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)) + "."

    passage = prose(90)
    texts = [None, "", "  \n ", "one two", "One TWO", "é" * 900, "a" * 1500, "x y " * 300]
    for _ in range(25):
        base = prose(rng.randint(5, 300))
        texts += [base, base.upper(), base]
        parts = base.split()
        for _ in range(3):
            edited = parts.copy()
            edited[rng.randrange(len(edited))] = "new"
            texts.append(" ".join(edited))
        texts.append(prose(30) + "\n" + passage + "\n" + prose(30))
    return [(k, t, "en") for k, t in enumerate(texts)]


ROWS = corpus()


@pytest.fixture(scope="module")
def docs(spark):
    # columns that operators use themselves must not disturb them
    return (spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(5)
            .withColumn("row", F.lit(1)).withColumn("score", F.lit("x")).withColumn("atom", F.lit(None).cast("int")))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("shard_bytes", [2000, 6_000_000])
def test_repeats_equal_brute_force(docs, empty, shard_bytes):
    texts = {d: (t or "").encode() for d, t, _ in ROWS}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    expected = {}
    for d, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected[d] = (len(t), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()), hashlib.sha256(kept).hexdigest(), kept)
    got = {r[0]: (*r[1:5], bytes(r[5])) for r in without_repeats(docs, shard_bytes=shard_bytes).collect()}
    assert got == expected
    assert without_repeats(empty).count() == 0


def test_shared_passage_is_spread_over_shards(spark, scratch):
    rng = random.Random(7)
    passage, *around = ("".join(rng.choices("abcdefgh ", k=n)) for n in [600] + [500] * 400)
    rows = spark.createDataFrame([(k, around[2 * k] + passage + around[2 * k + 1]) for k in range(200)], "row long, text string")
    spans = {r.row: r.spans for r in repeated_spans(rows, 400, 128, scratch, 20_000).collect()}
    covered = {k: {i for x in v for i in range(x.start, x.stop)} for k, v in spans.items()}
    assert len(covered) == 200 and all(set(range(500, 701)) <= v <= set(range(490, 711)) for v in covered.values())
    # the passage's first anchors are too large for a shard, the last ones are not
    largest = [spark.read.parquet(f"{scratch}/{name}").dropDuplicates(["anchor", "content"]).groupBy("anchor")
               .agg(F.sum(F.col("stop") - F.col("start")).alias("n")).agg(F.max("n")).first()[0] for name in ("shared", "shared-400")]
    assert largest[0] > 20_000 >= largest[1]


@pytest.mark.parametrize("in_memory", [2, 1 << 20])
def test_suffix_array_equals_sorting(in_memory):
    rng = np.random.default_rng(5)
    for n in range(2, 60):
        text = np.append(rng.integers(1, 4, n), 0)
        order, common = suffix_array(text, 1000, limit=200, in_memory=in_memory)
        suffixes = [text[i:].tolist() for i in range(n + 1)]
        assert order.tolist() == sorted(range(n + 1), key=suffixes.__getitem__)
        for a, b, c in zip(order, order[1:], common[1:]):
            assert suffixes[a][:c] == suffixes[b][:c] and suffixes[a][c:c + 1] != suffixes[b][c:c + 1]


def test_near_copies_equal_brute_force(docs, empty):
    sets = {}
    for d, t, _ in ROWS:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_groups(docs).collect()}
    assert got == {d: (len(sets[d]), root[d]) for d in sets}
    assert similarity_groups(empty).count() == 0


def linked(sets: list[set]) -> list[int]:
    """The smallest position that each set reaches by links, all pairs compared."""
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return root


def passage_with_own_words(own: list[int]) -> list[str]:
    """Made-up texts that share 104 words, each followed by so many words of its own."""
    return [" ".join([f"shared{i}" for i in range(104)] + [f"own{k}-{i}" for i in range(n)]) for k, n in enumerate(own)]


def test_near_copies_at_the_limit_equal_brute_force(spark):
    texts = passage_with_own_words([n for n in range(8, 20) for _ in range(3)])
    words = [t.split() for t in texts]
    expected = linked([{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in words])
    assert 1 < len(set(expected)) < len(texts)
    got = similarity_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), leader_rounds=1)
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == expected


def test_unlike_texts_with_a_shared_passage_are_not_all_paired(spark, monkeypatch):
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return judged(pairs, *rest)

    monkeypatch.setattr(jaccard, "judged", counted)
    texts = passage_with_own_words([16] * 60)
    got = similarity_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == list(range(60))
    assert sum(compared) <= 4 * 60


def test_bitmaps_never_rule_out_similar_sets():
    rng = np.random.default_rng(5)
    for n in (1, 9, 500, 513, 1030, 5000):
        sets = [rng.integers(0, 1 << 63, n, np.uint64)]
        sets += [np.concatenate([sets[0], rng.integers(0, 1 << 63, n * more // 100, np.uint64)]) for more in (10, 25, 400)]
        bits = [np.frombuffer(x.as_buffer(), np.uint64) for x in signatures(np.concatenate(sets), np.repeat(range(4), [len(x) for x in sets]), 4)]
        assert all(may_be_similar(bits[0], bits[k], n, len(sets[k]), 80) for k in range(3))
        other = np.frombuffer(signatures(rng.integers(0, 1 << 63, n, np.uint64), np.zeros(n, int), 1)[0].as_buffer(), np.uint64)
        assert not may_be_similar(bits[0], other, n, n, 80)


def test_cleaning_figures(docs, empty):
    expected = {}
    for d, t, _ in ROWS:
        t = t or ""
        w = WORD.findall(t)
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        expected[d] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
    got = clean_lines(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == expected
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert clean_lines(empty).count() == 0


def test_cleaning_drops_lines(spark):
    prose = "This line is plain prose, with a full stop."
    more = "After the menu, another sentence follows and ends the text."
    rows = [(1, f"{prose}\nHome | News | Sport | About\n{more}"), (2, "Home | News | Sport | About\nShop | Help | Terms | Jobs | Press")]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].text == f"{prose}\n{more}"
    assert not got[2].kept


def test_phrases_in_long_lines(spark):
    prose = " ".join(f"Sentence {k} says that word{k} differs from thing{k}." for k in range(12))
    rows = [(1, f"{prose} The privacy policy was discussed too."), (2, f"{prose}\nRead our privacy policy."),
            (3, "Click here, accept cookies, read the privacy policy. " * 3 + prose[:150])]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].text == rows[0][1]
    assert got[2].text == prose and got[3].n_failed_lines == 1


def test_shards_are_minimax(docs, empty):
    got = minimax_shards(docs, shards=7).collect()
    size = {d: len((t or "").encode()) + 16 for d, t, _ in ROWS}
    assert {r.doc_id: r.size for r in got} == size
    shards, of_text = {}, {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
        of_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for k, s in of_text.items() if k is not None)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    groups = Counter()
    for d, t, _ in ROWS:
        groups[t] += size[d]
    assert max(sum(r.size for r in s) for s in shards.values()) <= sum(size.values()) / 7 + max(groups.values())
    assert minimax_shards(empty).count() == 0


@pytest.mark.parametrize("copies", [(40,), (400,), (500, 300, 60)])
def test_shards_are_even_beside_large_groups(spark, copies):
    texts = [f"{k:084d}" for k in range(800)] + [f"{k:084d}" for k, n in enumerate(copies, 1000) for _ in range(n)]
    got = minimax_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=20).collect()
    loads = Counter()
    for r in got:
        loads[r.shard] += 1
    assert sorted(loads) == list(range(20))
    large = [n for n in copies if n > len(texts) / 20]
    rest = sorted(loads.values())[:20 - len(large)]
    # a shard misses the even share by at most half of the next group, and no group of the rest is larger than this
    slack = max([1, *(n for n in copies if n not in large)]) / 2 + 1
    assert sorted(loads.values())[20 - len(large):] == sorted(large)
    assert all(abs(n - sum(rest) / len(rest)) <= slack for n in rest)


def test_benchmark_items_are_found(spark, docs, empty):
    items = [(1, " ".join(ROWS[8][1].split()[:40])), (2, None), (3, ""), (4, "words that no document of this corpus has in it at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()}
    low = items[0][1].lower()
    assert {(d, 1) for d, t, _ in ROWS if t and low in " ".join(t.lower().split())} <= got
    assert {i for _, i in got} == {1}
    assert benchmark_matches(empty, benchmark).count() == 0


def test_documents_shorter_than_the_item(spark):
    words = [f"word{k}" for k in range(50)]
    texts = [" ".join(words[:k] + words[k + 1:]) for k in (0, 25, 49)] + [" ".join(words[:30]), "word1 word2"]
    found = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, round(r.similarity, 2), r.first_word, r.n_words) for r in found) == [
        (0, 7, 0.98, 0, 49), (1, 7, 0.82, 0, 49), (2, 7, 0.98, 0, 49)]


def test_quality_on_held_out_rows(spark, empty):
    rng = random.Random(1)
    # good texts are made-up prose, bad ones made-up tables and repeats
    def word() -> str:
        return "".join(rng.choices("aeinorst", k=5))

    good = [" ".join(word() for _ in range(rng.randint(1, 80))) + "." for _ in range(150)]
    bad = [" | ".join(word() for _ in range(20)) for _ in range(75)] + [(word() + " ") * 40 for _ in range(75)]
    rows = [(k, t, int(k < 150)) for k, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, quality int")
    labels = docs.where("doc_id % 3 > 0").select("doc_id", "quality")
    scored = with_scores(docs, train(docs.drop("quality"), labels)).where("doc_id % 3 = 0").collect()
    right = [(r.quality == 1) == (r.quality_score >= 0.7) for r in scored if r.quality is not None]
    assert sum(right) > 0.95 * len(right)
    assert all(0 <= r.quality_score <= 1 for r in scored)
    assert with_scores(empty, train(empty, labels)).count() == 0


def test_surrogates(spark, docs, empty):
    # every address, number and secret here is made up for the test
    secret = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    texts = ["Call +1 (017) 555-7713 or +10175557713.", f"a.b26@mail6.example.com from 97.51.17.173, token {secret}",
             "A.B26@MAIL6.EXAMPLE.COM, card 9807915762804490", "Frau Anna Schmidt and Herr Schmidt; г-жа Иванова, г-н Иванов."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in with_surrogates(frame, "key").orderBy("doc_id").collect()]
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}|\+\d{11}", got[0])
    assert len(phones) == 2 and re.sub(r"\D", "", phones[0]) == re.sub(r"\D", "", phones[1]) != "10175557713"
    mail = re.search(r"[a-z]\.[a-z]\d\d@[a-z]{4}\d\.[a-z]{7}\.com", got[1])[0]
    assert mail.upper() in got[2] and "mail6" not in got[1] and secret not in got[1] and "97.51.17.173" not in got[1]
    assert re.search(r"card \d{16}$", got[2]) and "9807915762804490" not in got[2]
    names = re.match(r"Frau (\w+) (\w+) and Herr (\w+); г-жа (\w+)ова, г-н (\w+)ов\.", got[3])
    assert names[2] == names[3] != "Schmidt" and names[4] == names[5] != "Иван"
    same = with_surrogates(docs, "key").collect()
    assert {(r.doc_id, r.text) for r in same} == {(d, t) for d, t, _ in ROWS}
    assert with_surrogates(empty, "key").count() == 0


def test_national_phones_and_bare_names(spark):
    # every name and number here is made up for the test
    phones = ["212-555-0123", "030 1234567", "+33 1 23 45 67 89", "01 23 45 67 89", "1-800-555-0123", "(030) 1234567"]
    others = "On 01.02.2024 and 2024-01-05 they sold 1,234,567 at 0.123456789."
    texts = ["; ".join(phones), others + " Call 212-555-0123.", "Mrs. Anna Smith's boat. Smith said that Anna Smith and SMITH left the blacksmith.",
             "Г-н Иванов пришёл. Позже видели Иванова.", "Smith is not named here."]
    got = [r.text for r in with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert re.sub(r"\d", "0", got[0]) == re.sub(r"\d", "0", texts[0])
    assert not any(a[-4:] == b[-4:] for a, b in zip(got[0].split("; "), phones))
    assert got[1].startswith(others) and got[1][-5:] != "0123."
    names = re.fullmatch(r"Mrs\. (\S+) (\w+)'s boat\. (\w+) said that (\S+) (\w+) and (\w+) left the blacksmith\.", got[2])
    assert names[2] == names[3] == names[5] == names[6] != "Smith" and names[1] == names[4] != "Anna"
    names = re.fullmatch(r"Г-н (\w+)ов пришёл\. Позже видели (\w+)ова\.", got[3])
    assert names[1] == names[2] != "Иван"
    assert got[4] == texts[4]


def test_short_numbers_all_get_surrogates_of_their_own(spark):
    # numbers made up for the test; more than half of all that their format allows
    numbers = [f"(01) {k:02d}" for k in range(100)] + [f"(01) {k:03d}" for k in range(0, 1000, 2)]
    frame = (spark.createDataFrame([(k, f"Call {x} now") for k, x in enumerate(numbers)], "doc_id long, text string")
             .withColumn("s", F.lit("kept")).withColumn("row", F.lit(1)).withColumn("mentions", F.lit(2)))
    got = with_surrogates(frame, "key").orderBy("doc_id").collect()
    assert len({r.text for r in got}) == len(numbers)
    assert all(re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", f"Call {x} now") and x not in r.text for r, x in zip(got, numbers))
    assert {(r.s, r.row, r.mentions, r.n_replaced) for r in got} == {("kept", 1, 2, 1)}


def test_short_addresses_all_get_surrogates_of_their_own(spark):
    # addresses made up for the test; more than half of all that their format allows
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f"{a}@{b}.de" for a in letters for b in letters[:16]]
    got = with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    replaced = {r.text for r in got}
    assert len(replaced) == len(texts) and not replaced & set(texts)


def test_surrogates_need_a_key(docs):
    with pytest.raises(ValueError):
        with_surrogates(docs, "")
