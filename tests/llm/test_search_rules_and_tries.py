"""Lexical search, quality rules and conversation tries against plain-Python versions.

All texts, labels and conversations here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tickdeck.llm import arrays, lexical_search, prefix_trie, quality_rules

SPACES = " \t\n\x0b\x0c\r"
TEXTS = [None, "", " \n\t", "one", "a b c d e f g h a b c d e f g h", "x " * 9, "L1 #\n\nL1 #\n L1 #\r\nL1 #", "Émile ÉMILE émile a_b",
         "x" * 300000, "日本語 のテキスト 日本語", " lead and\x0btrail \n", "one", "same words same words", "same words same words"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, made-up prose, and columns whose names the operators use themselves."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    prose = [" ".join(rng.choices(words, k=rng.randint(5, 80))) for _ in range(120)]
    rows = [(k, t, "a", 1.0, None, 7) for k, t in enumerate([*TEXTS, *prose])]
    return spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, rank string, score double, words string, n_words long")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)})
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, asked in items.items():
        scored = []
        for doc_id, c in counted:
            norm = 10 + 90 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in asked & c.keys())
            scored.append((-score, doc_id))
        found += [(item_id, k, d, -s) for k, (s, d) in enumerate(sorted(x for x in scored if x[0])[:top], 1)]
    return sorted(found, key=str)


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    items = [(1, "w1 W2 w2, w3"), (2, "same"), (3, None), (4, "nowhere"), (5, "ÉMILE one 日本語"), (2, "w59 w58"), (None, "w7"), (6, "w1 " * 50)]
    table = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    asked = defaultdict(set)
    for item_id, text in items:
        asked[item_id] |= set(terms(text))
    expected = plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], asked, 5)
    assert sorted((tuple(r) for r in lexical_search.search(docs, table, 5).collect()), key=str) == expected
    # The same in several groups of queries.
    monkeypatch.setattr(lexical_search, "GROUP_CHARS", 60)
    assert sorted((tuple(r) for r in lexical_search.search(docs, table, 5).collect()), key=str) == expected
    assert lexical_search.search(docs.limit(0), table).count() == lexical_search.search(docs, table.limit(0)).count() == 0


def test_small_tiles_and_pruning_change_no_score(monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(40)]
    queries = lexical_search.Queries([(k, " ".join(rng.choices(words, k=20))) for k in range(7)])
    ranking = lexical_search.Ranking(queries, 50, 900, lexical_search.np.arange(1, len(queries.terms) + 1))
    texts = pa.array([" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(50)])

    def scores():
        return lexical_search.np.concatenate([ranking.scores(n, held) for _, n, held in queries.tiles(texts)])

    whole = scores()
    monkeypatch.setattr(lexical_search, "CELLS_PER_TILE", 100)
    monkeypatch.setattr(lexical_search, "TERMS_PER_TILE", 3)
    assert (scores() == whole).all() and whole.shape == (50, 7)


def test_long_texts_hash_like_short_ones(monkeypatch):
    texts = pa.array(["Ünder the wörd", None, "a b" * 50, "日本 x語", "", "z" * 200, "end"])
    whole = [arrays.word_hashes(texts, split_unspaced=s, fold_accents=f) for s in (False, True) for f in (False, True)]
    monkeypatch.setattr(arrays, "SLICE_BYTES", 16)
    parts = [arrays.word_hashes(texts, split_unspaced=s, fold_accents=f) for s in (False, True) for f in (False, True)]
    for (h, at), (h2, at2) in zip(whole, parts):
        assert h.tolist() == h2.tolist() and at.tolist() == at2.tolist()


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if counts[w] > 1:
            covered.update(range(k, k + 8))
    lines = [x for x in (text or "").split("\n") if x.strip(SPACES)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_lines": len(lines),
            "n_distinct_words": len(set(words))}


def test_statistics_equal_plain_python(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = quality_rules.text_statistics(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = plain_statistics(texts[row["doc_id"]])
        assert {c: row[c] for c in expected} == expected, row["doc_id"]


def test_rules_learn_a_threshold_and_reject_by_it(spark):
    rows = [(k, " ".join(["wörd#" if k % 3 == 0 and j % 4 == 0 else f"word{j * k}" for j in range(30)]), k % 3 > 0) for k in range(1, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    statistics = quality_rules.text_statistics(docs)
    labelled = statistics.join(docs, "doc_id").selectExpr("*", "cast(good as int) as quality")
    rules = quality_rules.learn_rules(labelled.where("doc_id % 2 = 0"))
    judged = labelled.select("good", quality_rules.verdict(rules).alias("kept")).where("good = kept").count()
    assert rules and judged >= 0.98 * len(rows)
    assert quality_rules.learn_rules(labelled.limit(0)) == quality_rules.learn_rules(labelled.where("good")) == []
    assert statistics.select(quality_rules.verdict([]).alias("kept")).where("kept").count() == len(rows)


def test_rules_are_tried_in_order():
    first = (quality_rules.Condition("words", False, 3.5), quality_rules.Condition("symbols_per_char", True, 0.25))
    assert [str(c) for c in first] == ["words <= 3.5", "symbols_per_char > 0.25"]
    text = str(quality_rules.verdict([first, (quality_rules.Condition("words", True, 1e6),)]))
    assert text.index("0.25") < text.index("1000000.0")


def plain_trie(turns, everyone):
    conversations = {c: [] for c in everyone}
    for c, turn, role, text in turns:
        conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    paths = {c: [t[2:] for t in sorted(own)] for c, own in conversations.items()}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(totals[c][0] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        totals[node] = leaves, (len(members[node]) - 1) * words + sum(totals[c][1] for c in children[node])
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *totals[node]))
    return sorted(rows, key=str), {c: len(p) for c, p in paths.items()}


@pytest.mark.parametrize("height, segment", [(8, 4096), (2, 3), (3, 5)])
def test_trie_equals_plain_python(spark, monkeypatch, height, segment):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", segment)
    rng = random.Random(height)
    turns = [(c, t, rng.choice(["user", "user", None]), rng.choice(["yes please", "no", "no", ""]))
             for c in range(1, 80) for t in range(rng.randint(1, 14))]
    turns += [(200, None, "user", None), (200, 5, "user", "late one"), (201, 1, None, "no"), (201, -4, "user", "no")]
    everyone = [*range(1, 80), 0, 200, 201, 300]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, depth string")
    nodes, ends = prefix_trie.prefix_trie(table, spark.createDataFrame([(c,) for c in everyone], "conv_id long"), height)
    expected, _ = plain_trie(turns, everyone)
    assert sorted((tuple(r)[:7] for r in nodes.collect()), key=str) == expected
    assert sorted(r["conv_id"] for r in ends.collect()) == sorted(everyone)
    assert prefix_trie.prefix_trie(table.limit(0))[0].count() == 0


def test_digests_of_conversations_that_end_together(spark, monkeypatch):
    import hashlib

    monkeypatch.setattr(prefix_trie, "IDS_PER_PART", 7)
    table = spark.createDataFrame([(c, 0, "user", "hello" if c % 3 else "bye") for c in range(100)], "conv_id long, turn long, role string, text string")
    rows = prefix_trie.with_ends_digest(*prefix_trie.prefix_trie(table)).collect()
    ids = {0: [], 1: [c for c in range(100) if c % 3], 2: [c for c in range(100) if not c % 3]}
    assert {r["ends_sha256"] for r in rows} == {hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for v in ids.values()}
