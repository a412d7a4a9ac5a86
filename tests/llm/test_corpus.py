"""Corpus jobs against brute force, round trips and held-out accuracy.

All texts are made up for the tests: random syllables, with copies and odd rows among them.
"""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from cadence.llm import (decontaminate, jaccard, language, mixing, quality, substrings, token_counts,
                         toxicity, warc)
from cadence.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string"
SYLLABLES = {"xx": "ba de fi go lu mar nes pol".split(), "yy": "ska tro vik zem hul jyx orn qua".split()}


def prose(rng, lang="xx", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = [prose(rng, "xx" if k % 2 else "yy", rng.randint(1, 200)) for k in range(60)]
    for k in range(0, 20, 2):
        words = found[k].split()
        words[len(words) // 2] = "changed"
        found += [found[k], " ".join(words), prose(rng) + " " + found[k][:120]]
    return [*found, None, "", "  \n", "A", "a b c", "A B c", "é" * 60, "é" * 60, "12 34", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "xx" if k % 2 else "yy", ["a", "b", None][k % 3], "own", None)
            for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[60], (None, texts[1], None, None, None, None)], SCHEMA).cache()


def plain(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_groups_equal_brute_force(docs):
    rows = plain(docs)
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in set(group)}
    expected = sorted(((str(r[0]), len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)
    got = jaccard.similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(((str(r[0]), r[1], r[2]) for r in got), key=str) == expected


def test_groups_do_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(6)
    text, rows = prose(rng, words=120).split(), []
    for k in range(80):  # neighbours are similar, the first and the last text are not
        text[rng.randrange(len(text))] = f"changed{k}"
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame([*rows, rows[5], (100, prose(rng))], "doc_id long, text string")
    monkeypatch.setattr(jaccard, "HELD", 500)
    got = jaccard.similar_documents(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted([*((k, 0) for k, _ in rows), (5, 0), (100, 100)])


def test_full_sets_are_built_for_close_pairs_only(spark):
    rng = random.Random(7)
    common = prose(rng, words=900)  # brings all texts together, but makes none similar
    texts = [f"{prose(rng, words=900)} {common}" for _ in range(150)]
    folder = checkpoint_root(spark).removeprefix("file:")
    written = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)
    before = written()
    groups = jaccard.similar_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert groups.select("component_id").distinct().count() == len(texts)
    assert written() - before < sum(map(len, texts)) / 4


def test_repeats_equal_brute_force(docs):
    rows = [(2 ** 63 if i is None else i, (t or "").encode()) for i, t in plain(docs)]
    first = {}
    for i, data in rows:
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], i), i)
    expected = []
    for i, data in rows:
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    got = substrings.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted((2 ** 63 if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in got) == sorted(expected)


def test_a_common_phrase_alone_needs_no_comparison():
    rng = random.Random(5)
    noise = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80))
    rows = pa.record_batch({"doc_id": range(100), "text": [f"{noise()} a phrase in every text {noise()}" for _ in range(100)]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    block = substrings.Block(sink.getvalue().to_pybytes(), 1, "text", "doc_id", with_sides=True)
    assert np.unique(block.anchor, return_counts=True)[1].max() > 20  # the phrase brings many texts together
    judged = substrings._judge(pd.DataFrame([{
        "block": 0, "range": 0, **{c: getattr(block, c).tobytes() for c in ("anchor", "content", "doc", "sides")}}]))
    assert set(judged["state"][0]) == {substrings.FREE}


def test_benchmark_items_are_found_with_changed_words(spark):
    rng = random.Random(8)
    items = [prose(rng, words=30) for _ in range(12)]
    rows = [(k, prose(rng), None, None, None, None) for k in range(20)]
    for k, item in enumerate(items):
        words = item.split()
        words[7] = "changed"
        del words[20]
        rows.append((100 + k, f"{prose(rng)} {' '.join(words).upper()}, {prose(rng)}", None, None, None, None))
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "ba")], "item_id long, text string")
    docs = spark.createDataFrame([*rows, (None, None, *[None] * 4), (5, "", *[None] * 4)], SCHEMA)
    found = decontaminate.find_benchmark_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + k, k) for k in range(12)}
    assert all(r.edits == 2 for r in found)
    assert decontaminate.find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_mix_meets_targets(spark, docs):
    rng = random.Random(2)
    many = spark.createDataFrame(
        [(k, prose(rng, words=rng.randint(1, 40)), None, rng.choice(["a", "a", "a", "b", "c", None]), None, None)
         for k in range(3000)], SCHEMA)
    rows = mixing.mix_sources(many).select("source", "size", "source_size", "target", "copies").collect()
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * sum(r.source_size for r in sources.values()))
    for name, one in sources.items():
        assert one.target <= 2 * one.source_size + 1e-6
        taken = sum(r.size * r.copies for r in rows if r.source == name)
        assert taken == pytest.approx(one.target, rel=0.03)
    assert max(r.copies for r in rows) <= 2
    again = mixing.mix_sources(docs).select("doc_id", "copies", "score")
    assert sorted(again.collect(), key=str) == sorted(again.collect(), key=str)
    assert again.count() == docs.count() and mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_whole_texts(docs, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    expected = sorted((str(i), len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False)))
                      for i, t in plain(docs))
    assert sorted((str(r[0]), r[1], r[2]) for r in token_counts.count_tokens(docs, path).collect()) == expected


def test_languages(docs):
    model = language.fit_languages(docs.filter("doc_id % 5 <> 0"))
    rows = language.identify_languages(docs, model, keep=("doc_id", "text")).collect()
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 60 and r.doc_id % 5 == 0 and len(r.text) > 20]
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") for r in held)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify_languages(docs, language.fit_languages(docs.limit(0))).filter("lang_pred <> 'und'").count() == 0


def test_codewords_correct_errors():
    for n in (2, 4, 6, 12, 40):
        code = language.codewords(n)
        distance = (code.shape[1] - code @ code.T) / 2
        assert distance[~np.eye(n, dtype=bool)].min() >= (1 if n == 2 else 4)


def test_labelled_models_on_held_out_texts(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for k in range(400):
        words = prose(rng, words=rng.randint(20, 150)).split()
        toxic, poor = k % 4 == 0, k % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = "vilest"
            words[rng.randrange(len(words))] = "vilest"
        rows.append((k, " ".join(w + "%%" if poor else w for w in words), None, None, None, None))
        labels.append((k, int(not poor), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, *[None] * 4), (900, "", *[None] * 4)], SCHEMA)
    marks = spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    learnt, truth = marks.filter("doc_id % 3 <> 1"), {k: (q, t) for k, q, t in labels}
    for found, column, low in ((toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, learnt)), 1, 0.7),
                               (quality.score_quality(docs, quality.fit_quality(docs, learnt)), 0, 0.3)):
        scores = found.collect()
        assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
        held = [(r.score >= low) == truth[r.doc_id][column] for r in scores if r.doc_id in truth and r.doc_id % 3 == 1]
        assert np.mean(held) > 0.95
    assert quality.score_quality(docs, quality.fit_quality(docs, marks.limit(0))).count() == 402
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks.limit(0))).count() == 402


def test_network_gradient():
    rng = np.random.default_rng(1)
    net = toxicity.GatedNetwork(3, 4)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, mask, y = rng.normal(size=(5, 6, 3)), np.ones((5, 6), bool), np.array([0, 1, 1, 0, 1.0])
    loss = lambda: np.mean(np.logaddexp(0, net.score(x, mask)) - y * net.score(x, mask))
    for name, gradient in net.gradients(x, mask, y).items():
        at = tuple(0 for _ in gradient.shape)
        value = net.p[name][at]
        net.p[name][at] = value + 1e-2
        up = loss()
        net.p[name][at] = value - 1e-2
        down = loss()
        net.p[name][at] = value
        assert (up - down) / 2e-2 == pytest.approx(gradient[at], abs=2e-4)


def test_archives_round_trip(spark, scratch):
    big = "<p>é " + "x" * 200
    pages = [(3, "http://a/ b", big), (1, None, big), (7, "u", "short"), (8, "u", "short"), (9, "u", None),
             (None, "u", big), (1, None, big), (20, "u", "\r\n\r\n" + "y" * 3_000_000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    rows = warc.read_archives(index, scratch).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in rows) == sorted([
        ("3", "revisit", 1), ("1", "response", None), ("1", "response", None), ("None", "revisit", 1),
        ("7", "response", None), ("8", "response", None), ("9", "response", None), ("20", "response", None)])
    html = {i: (h or "").encode() for i, _, h in pages}
    for row in rows:
        assert row.payload_digest == hashlib.sha256(html[row.page_id]).hexdigest()
        assert row.payload is None or bytes(row.payload) == html[row.page_id]
    for entry in index.filter("page_id > 3").collect():
        fields, payload = warc.read_record(scratch, entry.asDict())
        assert fields["WARC-Record-ID"] == f"<urn:x-page:{entry.page_id}>" and payload == html[entry.page_id]


def test_pipeline_stages_accept_odd_rows(spark, docs, sf001):
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).count() == 0
        rows = stage(spark, rows, sf001).cache()
        assert rows.count() > 0
        if name != "mixed_sources":
            assert rows.columns == docs.columns
