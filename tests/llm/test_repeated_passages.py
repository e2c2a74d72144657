"""Removal of repeated passages against brute force; all texts are made up."""

import random

import numpy as np
import pytest

from tidyzone.llm import repeated_passages
from tidyzone.llm.suffix_array import share_prefix, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_suffixes_are_sorted_and_neighbours_compared(letters):
    rnd = np.random.default_rng(letters)
    for size in (1, 2, 60, 2000):
        text = rnd.integers(0, letters, size).astype(np.uint8)
        plain, depth = text.tobytes(), int(rnd.integers(8, 40))
        order = suffix_array(text, depth).tolist()
        beginnings = [plain[i : i + depth] for i in order]
        assert sorted(order) == list(range(size)) and beginnings == sorted(beginnings)
        padded = plain + bytes(depth)
        same = [padded[i : i + depth] == padded[j : j + depth] for i, j in zip(order, order[1:])]
        assert share_prefix(text, np.array(order), depth).tolist() == [False, *same]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_like_changes_of_several_words_change_the_hash(seed):
    words = [w for word in ("der", "for", "von", "the", "and") for w in (word, word.title())]
    texts = [f"{'er'[:cut]}{f' {w}' * 25}"[:98] + f" {end}" for w in words for cut in range(3) for end in "abinsyzDZ"]
    rows = np.array([list(t.encode().ljust(100)) for t in texts], dtype=np.uint8)
    assert len(np.unique(repeated_passages.row_hashes(rows, seed))) == len(set(texts))


def brute_force(rows, width):
    seen, found = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        plain = (text or "").encode()
        gone = bytearray(len(plain))
        for i in range(len(plain) - width + 1):
            part = plain[i : i + width]
            if part in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(part)
        found.append((key, len(plain), sum(gone), bytes(x for x, g in zip(plain, gone) if not g)))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(1)
    bits = ["ab", "a", "é", "xyz ", "  ", "a" * 41, *(f"w{i} " for i in range(12))]
    passages = ["".join(rnd.choices(bits, k=rnd.randint(1, 60))) for _ in range(20)]
    mixed = ["".join(rnd.choice(passages)[rnd.randint(0, 20) :] for _ in range(rnd.randint(0, 5))) for _ in range(100)]
    common = "this line opens many different documents, it really does "
    opened = [common + "".join(rnd.choices("qwertzuiop", k=90)) for _ in range(60)]
    texts = [*mixed, None, "", "a" * 3000, "ab" * 2000, *opened, opened[0]]
    return [*enumerate(texts), (None, passages[0] * 3)]


@pytest.mark.parametrize(("width", "hot"), [(100, 20_000), (100, 16), (32, 16)])
def test_what_stands_earlier_is_removed(spark, rows, monkeypatch, width, hot):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 20_000)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_passages.without_repeats(table, "doc_id", "text", width, hot).collect()
    got = [(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in found]
    assert sorted(got, key=repr) == brute_force(rows, width)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(empty, "doc_id", "text").count() == 0


def test_comparing_sorts_one_suffix_each_way_for_an_anchor(monkeypatch):
    width, slack, sorted_places = 100, 100 - repeated_passages.core_of(100), []
    rnd = np.random.default_rng(1)
    core = rnd.integers(97, 123, slack + width).astype(np.uint8)
    texts = np.tile(core, (50, 1))
    texts[:, :20] = np.arange(50)[:, None]
    columns = [texts.reshape(-1), np.arange(50), np.full(50, 500), np.full(50, slack), np.full(50, width)]
    row = {"slice": 0, "block": 0, "asked": [repeated_passages.planes(c) for c in columns]}

    def counted(text, depth, places=None):
        sorted_places.append(len(text) if places is None else len(places))
        return suffix_array(text, depth, places)

    monkeypatch.setattr(repeated_passages, "suffix_array", counted)
    made = repeated_passages.compare(repeated_passages.pa.Table.from_pylist([row]), width)
    spans = repeated_passages.from_planes(made.column("answers")[0].as_py()).reshape(-1, 2)
    assert sorted_places == [50, 50]
    assert spans[0].tolist() == [repeated_passages.NOTHING, 0]
    assert spans[1:].tolist() == [[20, slack]] * 49
