"""Corpus operators on small rows, all made up for these tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyzone.llm import (
    chat_format,
    decontamination,
    fingerprints,
    language_id,
    near_duplicates,
    packing,
    suffix_tree,
    token_files,
    toxicity,
    url_filter,
)
from tidyzone.llm.components import components
from tidyzone.llm.tokens import TextEncoder

WORDS = ["alpha", "beta", "gamma", "delta", "Über", "eps", "zeta.", "eta,", "theta", "iota"]


def texts(n, seed=3):
    rnd = random.Random(seed)
    made = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 40))) for _ in range(n)]
    return [None, "", " ", "\n", *made, made[0], made[0], "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts(40))] + [(None, "no id", None), (5, "again", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    rnd = random.Random(1)
    bits = ["a", "Bc", " ", " ", "\n", "\t", "'s", ".", ",", "é", "İ", "ΑΣ", "12", "\x1c", " ", "<|endoftext|>"]
    odd = ["".join(rnd.choices(bits, k=rnd.randint(0, 25))) for _ in range(3000)]
    encoder = TextEncoder(tokenizer(name))
    assert [encoder.encode(t) for t in odd] == encoder.encode_whole(odd)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(51)} | {
        (i, 100) for i in range(100, 140)
    }


def test_links_hold_every_near_pair(spark):
    rnd = random.Random(2)
    prints = [rnd.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5))) for p in prints for _ in range(4)]
    signed = sorted({p - (1 << 64) * (p >> 63) for p in prints})
    want = {
        (a, b)
        for i, a in enumerate(signed)
        for b in signed[i + 1 :]
        if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3
    }
    table = spark.createDataFrame([(p,) for p in signed], "p long")
    assert {tuple(r) for r in near_duplicates.links(table, "p", 3).collect()} == want
    assert {tuple(r) for r in fingerprints.near_fingerprints(table, "p", 3).collect()} == want


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    left = [r.text for r in kept.collect()]
    assert len(left) == len(set(left)) and "long " * 30_000 in left
    assert sum(not (t or "").split() for t in left) == 1


def test_different_texts_stay_whatever_their_ids(spark):
    made = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcdef"]
    rows = [*zip([None, None, None, 7, 7, 8], made), (None, made[0]), (7, made[3]), (9, made[4])]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == made


def test_fingerprints_are_equal_for_equal_texts(docs):
    found = fingerprints.fingerprints(docs.select("doc_id", "text", F.md5("text").alias("sum")), "text")
    rows = found.collect()
    assert len(rows) == docs.count()
    assert len({(r["sum"], r.fingerprint) for r in rows}) == len({r["sum"] for r in rows})


def test_contamination_matches_brute_force(spark, docs):
    known = texts(40)[8]
    items = [(1, known), (2, "Alpha!"), (3, None), (4, "--"), (5, "nowhere to be found")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, table, width=4).collect()

    def words_of(text):
        plain = (text or "").translate({ord(c): " " for c in ".,!-"})
        return plain.encode().lower().decode().split()

    split = {i: words_of(t) for i, t in items[:2]}
    windows = {(i, tuple(w[k : k + 4])) for i, w in split.items() for k in range(max(1, len(w) - 3))}
    want = {}
    for doc, text, _ in docs.collect():
        words = words_of(text)
        hit = {
            (k + j, i)
            for i, w in windows
            for k in range(len(words) - len(w) + 1)
            if tuple(words[k : k + len(w)]) == w
            for j in range(len(w))
        }
        if hit:
            want[doc] = (len({p for p, _ in hit}), sorted({str(i) for _, i in hit}))
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == want


def test_events_fold_into_messages_and_read_back(spark):
    events = [
        (1, 0, "message", "user", "a <|end|> b <\\|turn|>"),
        (1, 1, "message", "assistant", "dra"),
        (1, 2, "delta", None, "ft"),
        (1, 3, "regenerate", None, None),
        (1, 4, "delta", None, "fin"),
        (1, 5, "delta", None, "al<"),
        (1, 6, "message", "user", "typo"),
        (1, 7, "edit", None, "fixed"),
        (2, 0, "delta", "assistant", None),
    ]
    table = spark.createDataFrame(events, "conv long, seq long, kind string, role string, text string")
    shown = chat_format.render(chat_format.final_messages(table, "conv", "seq"), "conv")
    read = shown.select(
        "conv",
        chat_format.read_turns(chat_format.formatted(F.col("parts"))).alias("turns"),
        chat_format.learnt_text(F.col("parts")).alias("learnt"),
    )
    found = {r.conv: ([tuple(t) for t in r.turns], r.learnt) for r in read.collect()}
    assert found[1] == ([("user", events[0][4]), ("assistant", "final<"), ("user", "fixed")], "final<")
    assert found[2] == ([("assistant", "")], "")


def test_allow_rule_holds_for_all_addresses_of_a_page(spark):
    link = '<link rel="canonical" href="http://good.org/a">'
    pages = [
        (1, "http://good.org/a", ""),
        (2, "https://bad.net/b?utm_source=x", link),
        (3, "http://www.bad.net/b/", None),
        (4, "http://bad.net/c", ""),
        (5, None, None),
        (6, "no address", ""),
    ]
    rules = [url_filter.Rule("allow", "good.org", "/"), url_filter.Rule("block", "bad.net", "/c")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(table, rules, default="block").collect()}
    assert found == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block"}


def test_pages_are_told_apart_by_their_parameters(spark):
    urls = ["http://a.org/i?id=1", "https://www.a.org/i/?utm_source=x&id=1#top", "http://a.org/i?id=2", "http://a.org/i"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    keys = [r[0] for r in table.select(url_filter.page_key(F.col("url"))).collect()]
    assert keys == ["a.org/i?id=1", "a.org/i?id=1", "a.org/i?id=2", "a.org/i"]


def test_relative_links_are_completed_like_in_a_browser(spark):
    targets = ["//other.net/x", "next.html", "../up", "/top", "?page=2", "https://www.far.org/y"]
    pages = [("http://site.com/a/b.html", f'<link rel="canonical" href="{t}">') for t in targets]
    links = url_filter.stated_links(spark.createDataFrame(pages, "url string, html string"), "url", "html")
    found = {(r.page, r.target) for r in links.collect()}
    ends = ["other.net/x", "site.com/a/next", "site.com/up", "site.com/top", "site.com/a/b?page=2", "far.org/y"]
    assert found == {("site.com/a/b", end) for end in ends}


def test_token_parts_round_trip_and_detect_damage():
    rnd = np.random.default_rng(1)
    for ids in (np.array([7]), np.zeros(5000), rnd.zipf(1.3, 20_000) % 49_408, rnd.integers(0, 2**32, 3000)):
        ids = ids.astype("<u4")
        part = token_files.encode_part(ids)
        assert (token_files.decode_part(part) == ids).all()
        if len(ids) > 2048:
            assert (token_files.decode_part(part, 1, 2) == ids[1024:2048]).all()
    damaged = token_files.Part(**{**part.__dict__, "words": bytes(len(part.words))})
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_part(damaged)


def test_packed_pieces_hold_every_token_once(docs):
    rows = packing.pack(docs, "doc_id", "text", tokenizer("byte_bpe_50k.json"), 0, capacity=64, slots=4).collect()
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"))
    want = sorted(encoder.encode(r.text or "") + bytes(4) for r in docs.collect())
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, bytes(r.ids)))
    assert sorted(b"".join(ids for _, ids in sorted(p)) for p in by_doc.values()) == want
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at in (1, 2, 4, 8, 16, 32, 64)


def test_language_of_held_out_texts():
    rnd = random.Random(4)
    words = {"en": ["the", "and", "with", "that"], "de": ["und", "die", "nicht", "schön"]}
    make = lambda lang: " ".join(rnd.choices(words[lang], k=30)).encode()
    langs = ["en", "de"] * 100
    net = language_id.fit([make(x) for x in langs], langs)
    found, scores = language_id.classify(net, [make(x) for x in langs] + [b"the and " * 5000])
    assert found == [*langs, "en"] and all(0 <= s <= 1 for s in scores)


def test_languages_of_odd_texts(docs):
    found = language_id.identify(docs, None).collect()
    assert len(found) == docs.count() and {r.lang_pred for r in found} == {"und"}


def test_toxic_passages_are_found_where_they_are():
    rnd = random.Random(5)
    plain = lambda k: " ".join("".join(rnd.choices("abcde", k=4)) for _ in range(k))
    marks = [i % 2 for i in range(1200)]
    made = [f"{plain(40)} {'vile awful' if m else ''} {plain(40)}".encode() for m in marks]
    model = toxicity.fit(made, marks, 0.5)
    assert set(model.scores) == {b"vile", b"awful"}
    size, found = toxicity.passages(b"a b c vile awful d e f g", model.scores)
    assert size == 9 and [(a, b) for a, b, _ in found] == [(3, 4)]


def test_segments_are_the_maximal_ones():
    assert toxicity.segments([0, 1, 30], [2.0, 1.0, 4.0]) == [(0, 1, 3.0), (30, 30, 4.0)]


def test_text_scores_know_repeated_passages(spark):
    rnd = random.Random(6)
    passage = " ".join(f"w{rnd.randrange(400)}" for _ in range(60))
    rows = [(i, " ".join(f"w{rnd.randrange(400)}" for _ in range(60)), True) for i in range(60)]
    rows += [(100 + i, passage, True) for i in range(6)]
    rows += [(200, passage, False), (201, " ".join(sorted(passage.split())), False), (202, None, False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = {r.doc_id: r for r in suffix_tree.score_texts(table, "doc_id", "text", F.col("train")).collect()}
    assert len(found) == len(rows)
    assert found[200].score > found[200].base_score + 30
    assert found[200].base_score == pytest.approx(found[201].base_score)
    assert found[201].score < found[200].score
    assert (found[202].n_tokens, found[202].n_known) == (1, 1)


def test_words_are_scored_by_the_longest_kept_context(spark):
    rnd = random.Random(7)
    phrases = [[f"p{rnd.randrange(60)}" for _ in range(rnd.randint(2, 6))] for _ in range(25)]
    made = [[w for _ in range(12) for w in rnd.choice(phrases)] + [f"rare{i // 2}"] for i in range(90)]
    rows = [(i, " ".join(words), i % 5 > 0) for i, words in enumerate(made)]
    counts, tokens = Counter(), [[*words, ""] for words in made]
    spans = lambda x: [(i, tuple(x[i - n : i + 1])) for i in range(len(x)) for n in range(min(i, 3) + 1)]
    for i, x in enumerate(tokens):
        counts.update(s for _, s in spans(x) if i % 5)
    total = sum(c for s, c in counts.items() if len(s) == 1)
    norm = total + 0.1 * (sum(len(s) == 1 for s in counts) + 1)
    root = lambda word: (counts[word,] + 0.1) / norm
    left_out = lambda s: (counts[s] - 1 + left_out(s[1:])) / counts[s[:-1]] if len(s) > 1 else root(s[0])
    gain = Counter()
    for s, c in counts.items():
        if len(s) > 1:
            gain[s[:-1]] += c * math.log(left_out(s) / left_out(s[1:]))
    assert {len(s) for s, g in gain.items() if g >= 6} == {1, 2, 3}

    state = lambda s: (counts[s] + state(s[1:])) / (counts[s[:-1]] + 1) if len(s) > 1 else root(s[0])

    def score(x):
        best = {}
        for i, s in spans(x):
            if len(s) == 1 or gain[s[:-1]] >= 6:
                best[i] = state(s)
        return sum(map(math.log10, best.values()))

    table = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)
    for r in suffix_tree.score_texts(table, "doc_id", "text", F.col("train")).collect():
        x = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(x), sum(counts[w,] > 0 for w in x), total)
        assert r.base_score == pytest.approx(sum(math.log10(root(w)) for w in x))
        assert r.score == pytest.approx(score(x))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, item_id long")
    assert language_id.train(empty) is None and toxicity.train(empty, empty) is None
    assert near_duplicates.keep_one_per_group(empty).count() == 0
    assert decontamination.drop_contaminated(empty, empty).count() == 0
    assert packing.pack(empty, "doc_id", "text", tokenizer("byte_bpe_50k.json"), 0).count() == 0
    assert suffix_tree.score_texts(empty, "doc_id", "text", F.lit(True)).count() == 0
