"""Collocations, earlier strings and whitening against brute-force versions, on small rows made up for these tests."""

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slalom.llm import collocations, earlier_text, whitening

DOCUMENTS = "doc_id long, text string, lang string, key string, anchor int, n int, shard string, words int"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def documents(texts, langs=("en",)):
    """Rows whose further columns have names that the operators use themselves."""
    return [(i, text, langs[i % len(langs)], "k", 1, 2, "s", 3) for i, text in enumerate(texts)]


def phrases_by_hand(rows, least, top):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= count[p[i:i + n]]}
        rows = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), a, count[p[:k]], count[p[k:]], sizes[lang], score))
        found += [(lang, rank, row[2].decode(), *row[3:]) for rank, row in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_collocations_match_a_count_by_hand(spark):
    texts = [prose(i, 60, "abc") for i in range(60)] + [None, "", " \t ", "New York. New York, new york", "é ü é ü " * 9, "a", "a b!" * 30]
    rows = documents(texts * 2, ("en", "de", None))
    for top, least in ((2000, 8), (5, 11)):
        found = collocations.find_collocations(spark.createDataFrame(rows, DOCUMENTS), top, least).collect()
        assert sorted(map(tuple, found)) == phrases_by_hand(rows, least, top)


def test_a_phrase_found_in_one_shard_only_is_counted(spark):
    rows = documents([prose(i, 20) for i in range(40)] + ["rare pair of words " * 20])
    found = collocations.find_collocations(spark.createDataFrame(rows, DOCUMENTS).coalesce(1), least=20)
    assert "rare pair of words" in {r["phrase"] for r in found.collect()}


def test_a_phrase_is_looked_up_once_for_many_blocks(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 1)
    every = zlib.compress(b"\xff" * (1 << collocations.BITS_LOG2 - 3))
    batch = pd.DataFrame({"lang": "en", "text": ["One two", "one two", "two"]})
    found = pd.concat(collocations._look_up(every)(iter([batch, batch])))
    assert sorted(found.itertuples(index=False, name=None)) == [("en", "", 0, 10), ("en", "one", 1, 4), ("en", "one two", 2, 4), ("en", "two", 1, 6)]


def test_phrases_that_share_a_bit_with_a_frequent_one_are_not_looked_up():
    batch = pd.DataFrame({"lang": ["en"] * 2, "text": ["a b c d", "a b x"]})
    *_, phrases = next(collocations._blocks(iter([batch])))
    words, pairs = next(phrases), next(phrases)
    shift = np.uint64(collocations.BITS_LOG2)
    # "a", "b" and "a b" are frequent; "c" shares one cell, and "c d" has both cells but no frequent parts.
    marked = [h for x in (words[0], words[1], pairs[0], pairs[2]) for h in (x, x << shift)] + [words[2]]
    table = np.zeros(1 << collocations.BITS_LOG2 - 6, np.uint64)
    for cell in (int(h) >> 64 - collocations.BITS_LOG2 for h in marked):
        table[cell >> 6] |= np.uint64(1 << (cell & 63))
    found = pd.concat(collocations._look_up(zlib.compress(table))(iter([batch])))
    assert dict(zip(found["phrase"], found["n"])) == {"": 7, "a": 2, "b": 2, "a b": 2}


def test_collocations_of_nothing(spark):
    assert collocations.find_collocations(spark.createDataFrame([], DOCUMENTS)).isEmpty()


def cut_by_hand(rows):
    seen, found = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        found[i] = (len(data), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum(), np.frombuffer(data, np.uint8)[~gone].tobytes())
    return found


@pytest.mark.parametrize("crowd", [earlier_text.CROWD, 100])
def test_earlier_strings_match_a_search_by_hand(spark, monkeypatch, crowd):
    monkeypatch.setattr(earlier_text, "CROWD", crowd)
    passage, long = prose(1, 60), prose(2, 900)
    texts = [None, "", "short", passage[:100], passage[:99], long, long, long[:1500] + "edited" + long[1500:], "x" * 700, "ab" * 300 + "x" * 150,
             "é\U0001f600" * 120, "é\U0001f600" * 130, "\x00" * 250, *[prose(k, 30) + passage + prose(k + 50, 30) for k in range(10, 20)]]
    for ids in (range(len(texts)), [f"id {i:03}" for i in reversed(range(len(texts)))]):
        rows = list(zip(ids, texts))
        docs = spark.createDataFrame(rows, f"doc_id {'string' if isinstance(rows[0][0], str) else 'long'}, text string")
        found = {r[0]: (*r[1:4], bytes(r[4])) for r in earlier_text.remove_earlier_text(docs).collect()}
        assert found == cut_by_hand(rows)


def test_earlier_strings_without_ids(spark):
    text, other = prose(3, 80), prose(4, 80)
    rows = [(None, text), (None, text), (7, text), (None, other), (None, other)]
    found = earlier_text.remove_earlier_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r["kept"]) for r in found) == sorted([b"", b"", text.encode(), other.encode(), other.encode()])
    assert earlier_text.remove_earlier_text(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_suffix_order_sorts_every_kind_of_text():
    rng = np.random.default_rng(2)
    for low, high in ((97, 98), (97, 99), (0, 3), (0, 256)):
        data = rng.integers(low, high, 2000).astype(np.uint8)
        data = np.concatenate((data, data[300:900], data[:400]))
        wanted = rng.random(len(data) - 99) < 0.8
        order = earlier_text.suffix_order(data, wanted)
        runs = [data[i:i + 100].tobytes() for i in order]
        assert runs == sorted(runs) and sorted(order) == list(np.flatnonzero(wanted))


VECTORS = "vec_id long, embedding array<float>, x int, k int"


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    vectors[150:] = vectors[7]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, 1, 2) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).orderBy("id", "component").collect()
    assert [(r["id"], r["component"]) for r in found] == [(i, k) for i in range(300) for k in range(1, 5)]

    x = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([r["whitened"] for r in found]).reshape(300, 4)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert [int(r["deviation"]) for r in found[::4]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert {r["n"] for r in found} == {n} and max(r["identity_error"] for r in found) < 1e-9
    assert np.allclose([r["explained"] for r in found[:4]], values[::-1][:4] / values.sum())


def test_covariances_of_large_numbers_are_exact(spark):
    x = [[10 ** 9 + i, -(10 ** 9) + 3 * i * i % 7] for i in range(50)]
    fitted = whitening.fit_whitening(spark.createDataFrame([(v,) for v in x], "x array<long>"))
    small = np.array(x) - np.array([10 ** 9, -(10 ** 9)])
    assert np.allclose(np.sort(fitted.eigenvalues), np.linalg.eigvalsh(np.cov(small.T, bias=True)), rtol=1e-12)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(3)], VECTORS)
    assert [(r["component"], r["whitened"], r["deviation"]) for r in whitening.whiten(same).collect()] == [(1, None, 0), (2, None, 0)] * 3
    assert whitening.whiten(same.filter(F.lit(False))).isEmpty()


def test_phrase_scan_needs_a_few_times_its_text():
    rng = np.random.default_rng(1)
    letters = np.frombuffer(b"abcdefgh", np.uint8)[rng.integers(0, 8, (1_500_000, 6))]
    letters[:, -1] = 32
    texts = pd.DataFrame({"lang": "en", "text": [letters[at:at + 500].tobytes().decode() for at in range(0, len(letters), 500)]})
    everything, nothing = (zlib.compress(np.full(1 << collocations.BITS_LOG2 - 6, x, np.uint64)) for x in (2 ** 64 - 1, 0))
    tracemalloc.start()
    rows = sum(part["n"].sum() for part in collocations._scan(True, everything, nothing)([texts]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 5 * (len(letters) - 4 * len(texts))
    assert peak < 15 * letters.size
