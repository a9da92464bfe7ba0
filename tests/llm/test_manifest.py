"""The manifest against trees that are built by hand. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ticketflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int, node string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """The top of a tree, and for every leaf the siblings by level."""
    paths, level, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(a, min(a + 8, len(level))) for a in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for x in under[i]:
                    paths[x].append((i - run[0], [level[j] for j in run if j != i]))
        level, under = [sha(*(level[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return level[0], paths


def expected(rows, presented):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r[0], leaf_of(r, r[4]), leaf_of(r, presented(r))) for r in rows if r[2] == lang) for lang in langs}
    built = {lang: tree_of([x[1] for x in leaves]) for lang, leaves in trees.items()}
    root, above = tree_of([built[lang][0] for lang in langs])
    out = []
    for lang, up in zip(langs, above):
        subroot, paths = built[lang]
        for (doc_id, leaf, seen), path in zip(trees[lang], paths):
            for at, others in path + up:
                seen = sha(*others[:at], seen, *others[at:])
            siblings = [s for _, others in path + up for s in others]
            out.append((doc_id, leaf, subroot, root, sha(*siblings), seen, seen == root))
    return sorted(out)


@pytest.mark.parametrize("levels,sizes", [(4, {"en": 700, None: 1, "": 9}), (1, {"en": 530, "é": 8, "=": 65, None: 64}), (2, {"en": 1})])
def test_manifest_matches_trees_built_level_by_level(spark, levels, sizes):
    rows, odd = [], [None, "", "ÀB c", "x" * 5000, "plain"]
    for lang, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append((i * 7 % 1009, None if i % 5 else f"s{i}", lang, None if i % 3 else i, odd[i % 5], i, "clash"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    lower = F.translate("text", "ABC", "abc")
    got = manifest.manifest(docs, F.when(F.col("doc_id") % 2 == 0, lower).otherwise(F.col("text")), levels)
    want = expected(rows, lambda r: r[4].translate(str.maketrans("ABC", "abc")) if r[4] and r[0] % 2 == 0 else r[4])
    assert sorted(tuple(r) for r in got.collect()) == want
    assert {r[-1] for r in want} == ({True, False} if len(rows) > 1 else {True})


def test_an_unchanged_table_is_verified_and_an_empty_one_has_no_rows(spark):
    rows = [(1, "a", None, 1, "x", 0, ""), (1, "a", None, 1, "x", 0, ""), (None, None, None, None, None, 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.verified for r in manifest.manifest(docs).collect()] == [True] * 3
    assert manifest.manifest(docs.limit(0)).count() == 0


def test_places_follow_from_subtree_sizes():
    for leaves in (1, 7, 8, 9, 64, 65, 600):
        for levels in (0, 4):
            names = [str(i) for i in range(leaves)]
            log, places = manifest.build_log(names, levels), manifest.postorder(leaves, levels)
            assert sorted(p for level in places for p in level.tolist()) == list(range(len(log)))
            assert [log[p] for p in places[0].tolist()] == names
            for below, level in zip(places, places[1:]):
                for i, p in enumerate(level.tolist()):
                    assert log[p] == sha(*(log[q] for q in below[8 * i : 8 * i + 8].tolist()))
