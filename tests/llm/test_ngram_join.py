"""The n-gram join against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketflow.llm import ngram_join
from ticketflow.llm.shingles import shingle_sets


def token_set(text, n=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[a : a + n]) for a in range(max(1, len(words) - n + 1))} if words else set()


def groups_of(sets):
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(rnd, words, edits):
    """Edits at the ends and inside, so that similarities lie on both sides of the limit."""
    words = list(words)
    for _ in range(edits):
        at = rnd.choice([0, len(words) - 1, rnd.randrange(len(words))])
        words[at : at + rnd.randint(0, 1)] = [f"new{rnd.random()}"]
    return " ".join(words)


def corpus():
    rnd = random.Random(4)
    word = lambda: f"w{rnd.randrange(4000)}"
    common = [word() for _ in range(60)]
    texts = []
    for length in (9, 10, 11, 12, 21, 22, 40, 41, 80, 120, 200, 300):
        base = [word() for _ in range(length)]
        texts += [" ".join(base), " ".join(base).upper(), *(" ".join(base[: length - k]) for k in (1, 2, 4))]
        texts += [edited(rnd, base, rnd.randint(1, 4)) for _ in range(8)]
        texts += [" ".join(common + base[:k]) for k in (5, 20)]  # mostly a shared passage
    texts += [f"this page was last edited {i}" for i in range(30)]
    return [*texts, None, "", " \t\n", "one", "One", "one two", "x" * 3000]


@pytest.mark.parametrize("group_tokens", [ngram_join.GROUP_TOKENS, 700])
def test_components_match_all_pairs(spark, group_tokens):
    texts = {i * 3 + 5: t for i, t in enumerate(corpus())}
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], "doc_id long, text string, node string, n int").repartition(5)
    sets = {i: token_set(t) for i, t in texts.items()}
    group = groups_of(sets)
    got = ngram_join.join_documents(docs, group_tokens).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), g) for i, g in group.items()}
    assert 20 < len(set(group.values())) < len(group) - 40
    assert ngram_join.join_documents(docs.limit(0)).count() == 0


def test_similar_sets_share_enough_part_keys():
    """Pairs at the limit of similarity, of all small sizes and some large ones; the differences lie on either side."""
    rng = np.random.default_rng(2)
    for n in [*range(9, 200), 431, 1000, 5000]:
        for m in {n, n + 1, (n * 19) // 18, n * 10 // 9}:
            shared = -(-90 * (n + m) // 190)
            if shared > n:
                continue
            for _ in range(40):
                tokens = rng.integers(0, 1 << 63, n + m - shared, dtype=np.uint64)
                a, b = np.sort(tokens[:n]), np.sort(tokens[n - shared :])
                (keys, fewest), (others, least) = ngram_join.part_keys(a), ngram_join.part_keys(b)
                common = np.intersect1d(keys, others)
                counts = [int((common % 2 == odd).sum()) for odd in (0, 1)]
                assert any(counts[odd] >= max(fewest[odd], least[odd]) for odd in (0, 1)), (n, m)


def test_sets_of_long_texts_do_not_depend_on_how_they_are_read():
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices("a b cc DD é 漢字 xyz".split(), k=k)) + end for k in (0, 1, 2, 3, 9, 500) for end in ("", " ", "\n")]
    texts = pa.array([*texts, None, "x" * 700])
    for n in (3, 5):
        whole = list(shingle_sets(texts, n))
        assert [len(s) for s in whole] == [len(token_set(t.as_py(), n)) for t in texts]
        for part in (10, 50, 300):
            assert all(np.array_equal(a, b) for a, b in zip(whole, shingle_sets(texts, n, part), strict=True))


def test_keys_of_very_many_documents(spark):
    """All documents share most of their words; only pairs are similar."""
    start = " ".join(f"word{i}" for i in range(60))
    texts = [(i, f"{start} " + " ".join(f"own{i // 2}x{k}" for k in range(9)) + f" last{i}") for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    keys = ngram_join.token_sets(docs).select(F.col("doc_id").alias("node"), "keys")
    assert 0 < ngram_join.frequent_keys(keys).count() <= ngram_join.MOST_FREQUENT
    assert {r.doc_id: r.component_id for r in ngram_join.join_documents(docs).collect()} == {i: i - i % 2 for i in range(4000)}


def test_near_copies_do_not_meet_key_by_key(spark, monkeypatch):
    """Every text changes other words of one passage, so most pairs share many keys and are not quite similar."""
    rnd = random.Random(3)
    texts = {}
    for i in range(300):
        words = [f"word{k}" for k in range(150)]
        for k in rnd.sample(range(150), rnd.randint(2, 4)):
            words[k] = f"own{i}x{k}"
        texts[i] = " ".join(words)
    qualifying, met = ngram_join.qualifying, []

    def counted(meetings):
        met.append(meetings.count())
        return qualifying(meetings)

    monkeypatch.setattr(ngram_join, "qualifying", counted)
    got = ngram_join.join_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    group = groups_of({i: token_set(t) for i, t in texts.items()})
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(set(group.values())) > 20
    assert sum(met) < len(texts)
