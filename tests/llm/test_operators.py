"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import base64
import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from slalom.llm import (bpe, exact_dedup, fingerprints, mixing, near_dedup, personal_data, queries, repeated_text, sharding,
                        token_files, toxicity)

# The columns after the first four have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, hash string, row int, size string, draw int, places int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


def corpus() -> list[tuple]:
    passage, long = prose(1, 60), prose(2, 400)
    edited = long.split()
    edited[100] = "changed"
    texts = [None, "", "  \n", "one", "one two\tthree", "one two  three", long, " ".join(edited), long, long + " end",
             prose(3, 50) + " " + passage, passage + "\n" + prose(4, 30), "a b " * 60, "x" * 50_000, prose(5, 9_000),
             "é ü \U0001f600 " * 20]
    texts += [prose(k, 80) for k in range(100, 130)]
    sources = ["a", "b", None, "aé"]
    return [(i, t, None, sources[i % 4], None, 1, "s", None, 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_exact_copies(docs, nothing):
    texts = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in corpus()}
    found = exact_dedup.label_copies(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        same = [i for i, t in texts.items() if t == texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
        assert r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in found if r["kept"])
    assert exact_dedup.label_copies(nothing).isEmpty() and exact_dedup.drop_copies(nothing).isEmpty()


def test_mix_comes_near_its_targets(spark, nothing):
    rows = [(i, prose(i, 20 + i % 60), None, ["a", "b", "c", None][i % 4 if i % 3 else 0], None, 1, "s", None, 0) for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs, (5, 2, 1)).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in plan:
        assert r["size"] == len(words(rows[r["doc_id"]][1])) and r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    weights, goal, open_ = {"a": 5, "b": 2, "c": 1, None: 5}, {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(goal.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        goal |= {s: 3 * sizes[s] for s in full} if full else share
        open_ = open_ - full if full else set()
    for source in sizes:
        assert target[source] == pytest.approx(goal[source])
        assert abs(taken[source] - target[source]) <= 60
    mixed = mixing.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: r["repeats"] for r in plan if r["repeats"]})
    assert mixing.plan_mix(nothing, (5, 2, 1)).isEmpty() and mixing.mix(nothing, (5, 2, 1)).isEmpty()


def test_mix_with_a_long_document_empty_texts_and_shared_ids(spark):
    # Source "a" has 100 documents of 100 words and one of 1,000; source "b" is far smaller than its share.
    rows = [(i, "w " * 100, "a") for i in range(100)] + [(100, "w " * 1_000, "a")]
    rows += [(200 + i, text, "b") for i, text in enumerate(["w " * 30, "", None, "w"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.plan_mix(docs, (1, 9)).collect():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["repeats"] <= 3
    assert taken["b"] == target["b"] == 93 and abs(taken["a"] - target["a"]) <= 50
    # All rows with one id are taken or left together; those without an id are told apart by their texts.
    same = spark.createDataFrame([(7 if i % 2 else None, f"one {i}", "ab"[i % 3 == 0]) for i in range(60)], docs.schema)
    repeats = {(r["doc_id"], r["source"], r["repeats"]) for r in mixing.plan_mix(same, (3, 1)).collect()}
    assert sum(r[0] == 7 for r in repeats) == 2 and sum(r[0] is None for r in repeats) > 2


def test_shards_fit_and_split_only_where_needed(spark, docs, nothing, tmp_path):
    found = sharding.assign_shards(docs, limit=8_000).collect()
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["bytes"]
    assert len(found) == docs.count() and all(r["shard_bytes"] == sizes[r["shard"]] for r in found)
    for shard, size in sizes.items():
        assert size <= 8_000 or sum(r["shard"] == shard for r in found) == 1
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        parent = sum(r["bytes"] for r in found if r["shard"].startswith(shard[:-1]))
        assert shard == "" or parent > 8_000
    sharding.write_shards(docs, str(tmp_path / "shards"), limit=8_000)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == len(found) and written.columns == [*docs.columns, "shard"]
    sharding.write_shards(docs.withColumnRenamed("places", "Shard"), str(tmp_path / "named"), limit=8_000)
    assert spark.read.parquet(str(tmp_path / "named")).columns == [*docs.columns[:-1], "Shard", "shard_"]
    assert sharding.assign_shards(nothing).isEmpty()


def test_fingerprint_likeness_follows_common_runs(spark):
    base = prose(7, 600).split()
    pairs = [(" ".join(base), " ".join(base[:600 - cut] + prose(8, cut).split())) for cut in (1, 60, 150, 300, 600)]
    pairs += [("a b", "a  b\n"), ("", None), ("", "a"), (" ".join(base[:7]), " ".join(base[:7]))]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.fingerprint(F.col("a")).alias("x"), fingerprints.fingerprint(F.col("b")).alias("y"))
    for r in df.select("a", "b", fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).collect():
        x, y = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in (r["a"], r["b"]))
        true = len(x & y) / len(x | y) if x | y else 1.0
        assert r["near"] == pytest.approx(true, abs=0.15)


def test_repeated_windows_are_removed(docs, nothing):
    texts = {r[0]: words(r[1]) for r in corpus()}
    n = repeated_text.WINDOW
    count = Counter(tuple(w[p:p + n]) for w in texts.values() for p in range(len(w) - n + 1))
    found = repeated_text.remove_repeats(docs).collect()
    assert len(found) == len(texts) and sum(r["n_removed"] for r in found) > 1000
    for r in found:
        text = texts[r["doc_id"]]
        gone = {q for p in range(len(text) - n + 1) if count[tuple(text[p:p + n])] > 1 for q in range(p, p + n)}
        assert (r["n_words"], r["n_removed"]) == (len(text), len(gone))
        assert r["kept_text"].encode() == b" ".join(w for i, w in enumerate(text) if i not in gone)
    assert repeated_text.remove_repeats(nothing).isEmpty()


def test_repeats_of_texts_without_an_id_of_their_own(spark):
    passage = prose(1, 40)
    for same in (None, 7):
        rows = [(same, passage + " " + prose(2, 30)), (same, prose(3, 90)), (1, prose(4, 20) + " " + passage)]
        found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r["kept_text"] for r in found} == {prose(2, 30), prose(3, 90), prose(4, 20)}


def test_near_copies_of_texts_without_an_id_of_their_own(spark):
    for same in (None, 7):
        rows = [(same, prose(2, 200)), (same, prose(2, 200) + " end"), (same, prose(3, 90)), (same, prose(3, 90)), (same, "one"), (9, "one")]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        kept = [r["text"] for r in near_dedup.drop_near_copies(docs).collect()]
        assert sorted(" ".join(t.split()[:90]) for t in kept) == sorted([" ".join(prose(2, 200).split()[:90]), prose(3, 90), "one"])
        found = near_dedup.label_near_copies(docs).collect()
        assert len(found) == 6 and {r["class_id"] for r in found} == {same, 9 if same is None else 7}


def test_near_copies(docs, nothing):
    runs = {r[0]: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for r in corpus() for w in [words(r[1])]}
    label = {i: i for i in runs}
    for a in runs:
        for b in runs:
            if a < b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    found = near_dedup.label_near_copies(docs).collect()
    # The made-up text "a b a b ..." has few distinct runs but many occurrences; it is alone in both readings.
    assert {r["doc_id"]: r["class_id"] for r in found} == label
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.values()))
    assert near_dedup.label_near_copies(nothing).isEmpty()


def test_near_copies_on_one_template(spark):
    # Made-up pages: 160 words of template, then 34 of their own; pages 2k and 2k + 1 differ in the last words only.
    rows = [(i, prose(1, 160) + " " + prose(1000 + i // 2, 20) + " " + prose(5000 + i, 14)) for i in range(600)]
    found = near_dedup.label_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(600)}


def test_edits_of_one_text_are_compared_a_few_times_each(spark, monkeypatch):
    # Made-up copies of one text, each with one to four changed words.
    text, rng, rows = prose(1, 150).split(), random.Random(3), []
    for i in range(400):
        copy = list(text)
        for place in rng.sample(range(150), 1 + i % 4):
            copy[place] = f"new{i}"
        rows.append((i, " ".join(copy)))
    compared, verify = spark.sparkContext.accumulator(0), near_dedup._verify

    def counted(batches):
        for batch in batches:
            compared.add(len(batch))
            yield from verify([batch])

    monkeypatch.setattr(near_dedup, "_verify", counted)
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.label_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    runs = [near_dedup.labelled_runs(copy)[1] for _, copy in rows]
    label = list(range(400))
    for a in range(400):
        for b in range(a):
            if label[a] != label[b] and near_dedup.aligned_similarity(runs[a], runs[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert found == dict(enumerate(label))
    assert 0 < compared.value < 5 * len(rows)


def test_alignment_needs_the_same_order():
    a = near_dedup.labelled_runs(prose(1, 300))[1]
    assert near_dedup.aligned_similarity(a, a) == 1
    assert near_dedup.aligned_similarity(a, np.concatenate((a[150:], a[:150]))) == 0


def test_token_files(spark, tmp_path):
    rng = np.random.default_rng(1)
    lengths = {"a.bin": [3, 0, 5, 1, 40], "b.bin": [100], "c.bin": [0, 0], "d.bin": []}
    for name, counts in lengths.items():
        np.concatenate([np.append(rng.integers(0, 9, n), 9) for n in counts] or [[]]).astype("<u2").tofile(tmp_path / name)
    np.array([1, 9, 2, 3], "<u2").tofile(tmp_path / "open.bin")
    lengths["open.bin"] = [1, 2]
    for block in (1, 4, 7, 1 << 20):
        rows = token_files.document_lengths(spark, str(tmp_path), 9, block_tokens=block).collect()
        found = {}
        for r in sorted(rows, key=lambda r: r["document"]):
            found.setdefault(r["path"].split("/")[-1], []).append(r["n_tokens"])
        assert found == {name: counts for name, counts in lengths.items() if counts}


def ranks() -> dict[bytes, int]:
    merged = [b"th", b"the", b" t", b" the", b"aa", b"aaaa", b"ab", b"abab", b"\xc3\xa9", b"he", b"  ", b"'s"]
    return {token: k for k, token in enumerate([bytes([b]) for b in range(256)] + merged)}


def test_bpe_matches_the_library(spark):
    file = b"\n".join(base64.b64encode(t) + b" %d" % k for t, k in ranks().items())
    library = tiktoken.Encoding("small", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks(), special_tokens={})
    rng = random.Random(3)
    texts = [None, "", "the  the's\n\n thé", "a" * 3_000, "ab" * 700, "x\x1c \x1dy\x85z"]
    texts += ["".join(rng.choices("thea b'sé\n\t1.", k=rng.randint(0, 80))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", bpe.encode(F.col("text"), file).alias("ids"))
    for r in df.select("text", "ids", bpe.decode(F.col("ids"), file).alias("back")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")


def test_decoding_with_encoding_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(bpe, "HANDED_ON", 7)
    file = b"\n".join(base64.b64encode(t) + b" %d" % k for t, k in ranks().items())
    texts = [None, ""] + [prose(k, 20) + " the thé" for k in range(40)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    coded = df.select("text", bpe.encode(F.col("text"), file).alias("ids"), bpe.round_trip(F.col("text"), file).alias("both"))
    for r in coded.collect():
        assert r["both"]["ids"] == r["ids"] and bytes(r["both"]["decoded"]).decode() == (r["text"] or "")


def test_token_digests_take_one_python_process(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "the text")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / queries.RANK_FILE).write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for t, k in ranks().items()))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    plan = queries.token_ids(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_toxicity_on_held_out_texts(spark, nothing):
    # Made-up texts; "vile" stands for an insult.
    rows = [(i, prose(i, 40) + (" You VILE, thing" if i % 5 == 0 else " you kind thing")) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2), int(i % 5 == 0)) for i in range(200)] + [(201, None, 1)], "doc_id long, rude int, toxic int")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels, ("rude", "toxic")).collect()}
    assert kept == {i for i in range(401) if i % 5 or i == 400}
    assert toxicity.drop_toxic(docs, labels.filter("toxic = 0"), ("rude", "toxic")).count() == 401
    assert toxicity.drop_toxic(nothing, labels, ("rude", "toxic")).isEmpty()


def test_toxicity_of_words_with_rare_endings():
    # Made-up texts; words that begin with "villain" stand for insults, and nearly each of their endings occurs once.
    texts = [prose(i, 60) + "".join(f" villain{prose(1000 * i + k, 3).replace(' ', '')}" for k in range(3 * (i % 5 == 0))) for i in range(800)]
    toxic = np.array([[int(i % 5 == 0)] for i in range(800)])
    chain = toxicity.train(texts[:400], toxic[:400], np.arange(400) % 7 % 3)
    scored = toxicity.score_texts(texts[400:], chain)
    assert ((scored[:, -1] >= chain.threshold) == toxic[400:, 0]).all()


def test_personal_data(spark):
    # Made-up addresses and numbers.
    good, bad = "4111111111111111", "4111111111111112"
    texts = [f"mail a.b@c.example.com, card {good} or {good[:4]} {good[4:]}", f"wrong digit {bad} here", None, "",
             "ip 10.0.0.255 and 10.0.0.256", "call +1 (234) 555-0100 now", "1" * 3_000, "version 2.0"] + [f"card {good}"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()
    spans = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]], s["base"]) for s in r["spans"]] for r in found}
    assert spans[0] == [("email", "a.b@c.example.com", True), ("card", good, True), ("card", f"{good[:4]} {good[4:]}", True)]
    assert spans[1] == [("card", bad, False)]
    assert ("ip", "10.0.0.255", True) in spans[4] and spans[5] == [("phone", "+1 (234) 555-0100", True)]
    assert spans[2] == spans[3] == spans[6] == spans[7] == []


def test_mentions_of_one_number_agree_across_a_long_text():
    # Made-up numbers; the shapes of the first and the last mention's neighbours say nothing about them.
    counts = [("shape", "12 1 ", 0, 0, 50), ("shape", "12 1 ", 4, 0, 50), ("shape", "4 1 ", 0, 0, 900), ("shape", "12 3 +-", 4, 0, 900),
              ("1", "", 0, 0, 500), ("1", "", 4, 4, 500), ("0", "", 0, 0, 500), ("0", "", 4, 0, 100), ("2", "", 0, 0, 500), ("2", "", 4, 4, 50)]
    field, graph = personal_data.Field(counts), personal_data.Graph()
    alone = graph.add("order 123456789012 of 2020")
    text = graph.add("call +12-3456-789012 or " + " then 2020 ".join(["123456789012"] * 40))
    labels = field.infer(graph)
    numbers = [labels[i] for i in text if graph.words[i][2] != "2020"]
    assert set(numbers) == {4} and labels[alone.start] == 0
    second = personal_data.Graph()
    again = second.add("order 123456789012 of 2020")
    assert (field.infer(second) == labels[alone.start:alone.stop]).all() and len(again) == 2


def test_small_random_fields_match_full_enumeration():
    rng = np.random.default_rng(4)
    for _ in range(30):
        # Made-up numbers without repeats or like shapes form chains, where the messages are exact.
        words = ["1", "23", "456", "7890", "12345"][:rng.integers(1, 6)]
        shapes = [("shape", f"{len(w)} 1 ", y, 0, int(rng.integers(1, 50))) for w in words for y in range(5)]
        pairs = [("0", "", y, z, int(rng.integers(1, 50))) for y in range(5) for z in range(5)]
        field, graph = personal_data.Field(shapes + pairs), personal_data.Graph()
        graph.add(" ".join(words))
        weights = np.zeros((5,) * len(words))
        for at in np.ndindex(weights.shape):
            weights[at] = np.exp(sum(field.shapes[f"{len(w)} 1 "][y] for w, y in zip(words, at))
                                 + sum(field.pairs[0, y, z] for y, z in zip(at, at[1:])))
        best = [weights.sum(axis=tuple(k for k in range(len(words)) if k != i)).argmax() for i in range(len(words))]
        assert field.infer(graph).tolist() == best


def test_fixed_patterns_match_plain_regular_expressions():
    rng = random.Random(9)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(4_000):
        text = "".join(rng.choices("ab1@..- 2", k=rng.randint(0, 40)))
        found = personal_data.base_spans(text)[0]
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == 1] == [
            m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]


def test_toxicity_fit_stores_only_the_marks_that_occur():
    rng, rows, width = np.random.default_rng(2), 6_000, 8_000
    owner, y = np.repeat(np.arange(rows), 20), (np.arange(rows) % 2).astype(float)
    # Each text has its own kind's marks, so that all marks are worth a column.
    bucket = rng.integers(0, width // 2, len(owner)) * 2 + (owner % 2)
    pairs = np.unique(owner * width + bucket)
    tracemalloc.start()
    model = toxicity._fit(pairs // width, pairs % width, np.zeros((rows, 0)), y, np.ones(rows, bool), 1e-4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.buckets) > width // 2
    assert ((model.probability(pairs // width, pairs % width, np.zeros((rows, 0))) > 0.5) == y).all()
    # One number for each text and mark would take 4 * rows * width bytes.
    assert peak < 4 * rows * width
