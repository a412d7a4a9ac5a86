"""Near vectors, conversation openings and spelling variants against brute force on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadence.llm import near_vectors, spelling, turn_trie
from cadence.llm.storage import stored


def components(n, links):
    """Smallest index reachable from every index."""
    group = list(range(n))
    for i, j in links:
        old, new = max(group[i], group[j]), min(group[i], group[j])
        group = [new if g == old else g for g in group]
    return group


VECTORS = "embedding array<double>, vec_id long, vector string, n int"


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 7])
def test_near_vectors_equal_brute_force(spark, block):
    rng = np.random.default_rng(3)
    rows = list(rng.normal(size=(60, 24)))
    rows += [rows[0] + rng.normal(size=24) * 0.05 for _ in range(40)]  # one tight group
    rows += [rows[k] * 3 for k in range(5)] + [rows[7]] * 12  # other lengths and copies
    rows += [rows[9][:20], np.zeros(24)]
    rows = [r.tolist() for r in rows] + [None, [], [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [1e300] * 24]
    unit = [None if not r or None in r or not np.isfinite(r).all() or not any(r) else
            np.array(r) / max(map(abs, r)) / np.linalg.norm(np.array(r) / max(map(abs, r))) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if unit[i] is not None and unit[j] is not None
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9]
    degree = Counter(k for pair in links for k in pair)
    group = components(len(rows), links)
    data = spark.createDataFrame([(r, 100 + k, "clash", 1) for k, r in enumerate(rows)], VECTORS)
    got = sorted(map(tuple, near_vectors.near_vectors(data, block=block).collect()))
    assert got == [(100 + k, degree[k], 100 + group[k], group[k] == k) for k in range(len(rows))]


def test_near_vectors_without_rows_or_ids(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = spark.createDataFrame([([1.0, 0.0], None, "", 1), ([2.0, 0.0], 5, "", 1), ([0.0, 1.0], None, "", 1)], VECTORS)
    got = sorted(map(tuple, near_vectors.near_vectors(rows).collect()), key=str)
    assert got == [(5, 1, 5, True), (None, 0, None, False), (None, 1, 5, False)]


TURNS = "text string, role string, turn long, conv_id long, path string, head int"


def nodes_of(conversations):
    """Trie nodes of ``{conv_id: [(role, text), ...]}`` by listing every prefix."""
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[x] for x in below[k]) or 1
        saved[k] = sum(saved[x] for x in below[k]) + ((len(members[k]) - 1) * len(k[-1][1].encode()) if k else 0)
    ends = lambda k: ",".join(str(c) for c in sorted(members[k]) if len(conversations[c]) == len(k))
    return sorted(((min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(below[k]), leaves[k], saved[k],
                    hashlib.sha256(ends(k).encode()).hexdigest()) for k, m in members.items()), key=str)


@pytest.mark.parametrize("container", [turn_trie.CONTAINER, 8, 1])
def test_openings_equal_brute_force(spark, container):
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "ho", "é" * 9, ""])) for _ in range(rng.randint(0, 5))]
             for c in range(-20, 60)}
    talks |= {c: [("user", "same")] * 3 for c in range(100_000, 100_040)}  # equal conversations
    talks[7] = [("user", "long " * 50_000)]
    rows = [(t or None, r or None, None if k == 0 else k, c, "clash", 1)
            for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    data = spark.createDataFrame([*rows, ("lost", "user", 1, None, None, None)], TURNS)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = turn_trie.conversation_trie(data, ids, container=container)
    assert sorted(map(tuple, got.collect()), key=str) == nodes_of(talks)


def test_openings_without_conversations(spark):
    assert turn_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def variants_of(texts, min_length=5, min_count=3):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(
        {c: c + 32 for c in range(65, 91)})))
    n = {w: k for w, k in counts.items() if len(w) >= min_length and k >= min_count}
    cut = lambda w: {w[:i] + w[i + 1:] for i in range(len(w))}
    one_apart = lambda a, b: (a in cut(b) or b in cut(a) or (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1))
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(rows, key=str)


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(9)
    stems = ["".join(rng.choices("abeéÉ", k=rng.randint(4, 8))) for _ in range(60)] + ["x" * 3000, "x" * 3001]
    texts = []
    for k, w in enumerate(stems):
        texts += [w.upper() if k % 3 else w] * rng.choice([1, 3, 7, 20, 50])
        at = rng.randrange(len(w))
        texts += [f"{w[:at]}{rng.choice(['', 'q', w[at] + 'a'])}{w[at + 1:]}, 12"] * rng.choice([2, 3, 8])
    texts += [None, "", "12 ?!", "chain chain chain chains chains chains " * 2 + "chain " * 9 + "chainsy " * 3]
    data = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert sorted(map(tuple, spelling.spelling_variants(data).collect()), key=str) == variants_of(texts)
    assert spelling.spelling_variants(data.limit(0)).count() == 0


def test_signatures_of_words_stay_off_the_driver(spark):
    words = stored(spark.createDataFrame([("chain", 9), ("chains", 3)], "word string, n long"), "words")
    assert "Broadcast" not in spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
