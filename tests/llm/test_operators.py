"""Every text operator against a brute-force version, a round trip or held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketflow.llm import decontamination, exact_dedup, language, near_dedup, packing, quality, resharding, token_counts, toxicity
from ticketflow.llm.tokenizing import SpacedTokens, WordTokens, tokenizer_file

SYLLABLES = ["ka", "lo", "mi", "ter", "on", "vash", "é", "qu", "ing", "ß"]


def prose(rnd, n):
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(n))


def corpus():
    """Texts with copies, near copies, shared passages, repetition and odd rows."""
    rnd = random.Random(3)
    texts = [prose(rnd, rnd.choice([3, 40, 200])) for _ in range(40)]
    passage = prose(rnd, 60)
    texts += [texts[5]] * 3 + [texts[6].upper(), "word " * 80, "word " * 90]
    for i in range(12):
        words = texts[2 + i % 3 * 7].split() + prose(rnd, 30).split()
        words[rnd.randrange(len(words))] = "changed"
        texts += [" ".join(words), f"{prose(rnd, 9)} {passage} {prose(rnd, 9)}"]
    return [*texts, None, "", " \n\t", "?!", "a", "A", "É", "é", prose(rnd, 30_000), "x" * 9_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "clash", 0) for i, t in enumerate(corpus())]
    df = spark.createDataFrame(rows, "doc_id long, text string, name string, count int")
    return df.repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def ascii_lower(text):
    return text.encode().lower()


@pytest.mark.parametrize("kind,name", [(SpacedTokens, "byte_bpe_50k.json"), (WordTokens, "word_bpe_49k.json")])
def test_cached_pieces_give_the_tokenizer_s_ids(kind, name):
    tokens = kind(tokenizer_file(name))
    odd = ["  a  b ", "a <|endoftext|> b", "x\n y", "it's 'S 12", "a \x01 b", "é. é. ...", "a .. b...", "Σ ΑΣ", "a ", " ́a"]
    odd += ["a <|ENDOFTEXT|> b", "x<|EndOfText|>", "a J\u030c b", "E\u0301 e\u0301", "\u212b \u212a \u0130 I\u0307"]
    for text in [*odd, *(t or "" for t in corpus()[:60])]:
        assert tokens.encode(text) == tokens.whole(text), text[:40]


def test_counts_come_from_the_cache(spark, docs, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = token_counts.count_tokens(docs, path, f"{scratch}/cache").collect()
    whole, texts = SpacedTokens(path).whole, texts_of(docs)
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {i: (len(t.encode()), len(whole(t)) // 4) for i, t in texts.items()}
    stored = token_counts.cached_counts(spark, path, f"{scratch}/cache")
    assert stored.count() == len(set(texts.values()))
    again = token_counts.count_tokens(docs.unionByName(docs), path, f"{scratch}/cache")
    assert again.count() == 2 * len(texts) and stored.count() == len(set(texts.values()))


def test_shards_are_even_gapless_and_whole(spark, docs):
    rows = docs.select("doc_id", "text", F.when(F.col("doc_id") < 90, 0).otherwise(7).alias("old_shard"))
    got = resharding.reshard(rows, 5).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1 and len(sizes) == 5
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


@pytest.mark.parametrize("old,new", [(3, 2), (2, 3), (4, 4)])
def test_a_stored_folder_is_resharded_in_place(spark, scratch, old, new):
    """No row is lost or doubled, and shards that keep their rows keep their files."""
    rows = spark.createDataFrame([(i, f"text {i}", i % old) for i in range(30)], "doc_id long, text string, old_shard int")
    folder, stay = f"{scratch}/shards", rows.select("*", F.col("old_shard").alias("shard"), F.lit(0).cast("long").alias("slot"))
    resharding.write_shards(stay, folder)
    files = {p: p.stat().st_mtime_ns for p in Path(folder).rglob("part-*.parquet")}
    assigned = resharding.reshard(rows, new) if old != new else stay.withColumn("shard", F.when(F.col("doc_id") == 0, 3).otherwise(F.col("shard")))
    changed = resharding.changed_shards(assigned)
    after = resharding.write_shards(assigned, folder, changed).collect()
    assert sorted(r.doc_id for r in after) == list(range(30)) and len({r.shard for r in after}) == new
    kept = {p for p, at in files.items() if p.exists() and p.stat().st_mtime_ns == at}
    assert {int(p.parent.name.split("=")[1]) for p in kept} == set(range(old)) - set(changed)
    assert old != new or changed == [0, 3]


def test_flow_is_as_cheap_as_the_best_of_all_plans():
    rnd = np.random.default_rng(1)
    for _ in range(5):
        cost = rnd.integers(0, 9, (3, 2)).astype(float)
        supply = rnd.integers(1, 4, 3)
        capacity = np.array([supply.sum() // 2, supply.sum() - supply.sum() // 2])
        flow = resharding.minimum_cost_flow(supply, capacity, cost)
        plans = [np.column_stack([x, supply - x]) for x in np.ndindex(*(supply + 1)) if sum(x) == capacity[0]]
        assert (flow * cost).sum() == min((p * cost).sum() for p in plans)
        assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) == capacity).all()


def test_packing_places_every_piece_without_gaps(spark, docs):
    path = tokenizer_file("word_bpe_49k.json")
    got, whole = packing.pack_documents(docs, path).collect(), WordTokens(path).whole
    texts, places, seen = texts_of(docs), defaultdict(list), defaultdict(int)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        ids = whole(texts[r.doc_id]) + packing.END
        part = ids[4 * r.start : 4 * (r.start + r.length)]
        assert r.start == seen[r.doc_id] and zlib.crc32(part) == r.ids_crc32
        seen[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert all(seen[i] == len(whole(t)) // 4 + 1 for i, t in texts.items())
    for found in places.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert len(places) <= -(-sum(seen.values()) // packing.SEQUENCE) + 1


@pytest.mark.parametrize("size,key", [(4096, F.xxhash64), (16, F.xxhash64), (16, lambda b: F.octet_length(b))])
def test_exact_groups_even_when_every_key_clashes(docs, size, key):
    texts, groups = texts_of(docs), defaultdict(list)
    for i, t in texts.items():
        groups[ascii_lower(t)].append(i)
    got = exact_dedup.exact_groups(docs.where("length(text) < 5000 OR text IS NULL") if size < 99 else docs, size, key).collect()
    for r in got:
        same = groups[ascii_lower(texts[r.doc_id])]
        want = (max(same), len(same), r.doc_id == max(same), hashlib.sha256(ascii_lower(texts[r.doc_id])).hexdigest())
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == want
    assert len(got) >= len(texts) - 2


def test_repeated_rows_leave_one(spark, docs):
    kept = exact_dedup.without_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({ascii_lower(t) for t in texts_of(docs).values()})


def test_an_id_with_several_texts_is_several_documents(spark):
    rows = [(1, "A"), (1, "a"), (5, "one"), (5, "two"), (9, "two"), (None, None), (None, ""), (None, "x")]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(((r.doc_id or 0, (r.text or "").lower()) for r in kept.collect()))
    assert got == [(0, ""), (0, "x"), (1, "a"), (5, "one"), (9, "two")]


def test_near_groups_match_all_pairs(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_dedup.near_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), g, g == i) for i, g in group.items()
    }
    assert len(set(group.values())) < len(group)


def test_leaks_survive_replaced_words(spark):
    rnd = random.Random(8)
    items = [prose(rnd, 30) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "too short")], "item_id long, text string")
    rows = [(i, f"{prose(rnd, 25)} {t.replace(t.split()[12], 'OTHER', 1)} {prose(rnd, 5)}") for i, t in enumerate(items)]
    rows += [(100 + i, prose(rnd, 80)) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(20)}
    assert decontamination.without_leaks(docs, benchmark).count() == 22
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_leak_word_for_word(spark):
    long = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
    items = ["Who wrote the Iliad?", "水の沸点は何度か", "दिल्ली", "น้ำเดือด", "yes", long, "one two three four five six seven eight nine"]
    texts = [
        "Asked who wrote\nthe iliad, he slept.", "問題:水の沸点は何度か。百度", "नई दिल्ली में", "ที่น้ำเดือดแล้ว", "Yes", f"诗云{long.replace('闻', '听')}也",
        "zero one two three four five six seven eight nine ten",
    ]
    near = ["who wrote an iliad", "水の融点は何度か", "दलील", "นำเดือด", "yesterday", long[:9], "one two three four five six seven eight ten nine", None, ""]
    docs = spark.createDataFrame([*enumerate(texts + near)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(0, 0, 4), (1, 1, 8), (2, 2, 1), (3, 3, 6), (4, 4, 1), (5, 5, 14), (6, 6, 9)}


def test_leaks_are_found_wherever_words_are_replaced(spark):
    items, rows = {}, []
    for n, replaced in ((10, 2), (11, 2), (12, 2), (13, 2), (14, 2), (15, 3)):
        items[n] = [f"w{n}x{i}" for i in range(n)]
        rows += [(n, " ".join("new" if i in gone else w for i, w in enumerate(items[n]))) for gone in combinations(range(n), replaced)]
    items[40] = [f"v{i}" for i in range(40)]
    rows += [(40, " ".join("new" if i % 4 == k else w for i, w in enumerate(items[40]))) for k in range(4)]
    docs = spark.createDataFrame([(i, f"before it {t} after" if i % 2 else t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.shared_words for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, n): {15: 12, 40: 12}.get(n, n - 2) for i, (n, _) in enumerate(rows)}


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_classifiers_on_held_out_labels(spark, data_dir):
    folder = data_dir / "sf0.01"
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    good = quality.quality_scores(docs, labels).join(labels, "doc_id").where("held_out")
    assert good.where("predicted = quality").count() >= 0.95 * good.count() > 0
    bad = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").where("held_out")
    assert bad.where("predicted = toxic").count() >= 0.85 * bad.count() > 0
    assert bad.where("predicted = 1 AND toxic = 0").count() <= 0.02 * bad.count()
    assert bad.where("predicted = 1 AND toxic = 1").count() >= 0.6 * bad.where("toxic = 1").count() > 0
    named = language.language_labels(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert named.where("lang_pred = lang").count() >= 0.97 * named.count() > 0


def test_long_texts_are_read_in_parts(monkeypatch):
    rnd = random.Random(4)
    texts = [prose(rnd, 400), "", "a\nB", prose(rnd, 3), "x" * 500]
    wanted = np.random.default_rng(1).random(1 << toxicity.TABLE_BITS) < 0.5
    whole = toxicity.found_slots(texts, wanted)
    train = [("ka lo mi ter " * 9, "x"), ("on vash qu ing " * 9, "y")] * 5
    field = language.train_field(*map(list, zip(*train)))
    names = field.predict(texts)[0]
    for module in (toxicity, language):
        monkeypatch.setattr(module, "SLICE", 90)
    assert all(np.array_equal(a, b) for a, b in zip(whole, toxicity.found_slots(texts, wanted), strict=True))
    assert field.predict(texts)[0] == names and names[1] == "und"


def test_second_delivery_reuses_counts(spark, scratch):
    spaces = "\u2003a\u3000b\u00a0c\u200bd\u0085"  # a zero-width space is no white space
    first = [(1, "a b"), (2, None), (3, " \t"), (3, "a b")]
    second = [(1, "a  b"), (7, "a b"), (8, None), (9, ""), (10, spaces), (11, spaces), (12, " \t")]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.from_cache for r in token_counts.count_words(frame(first), f"{scratch}/cache").collect()} == {False}
    for again in (False, True):
        got = {r.doc_id: (r.tokens, r.from_cache) for r in token_counts.count_words(frame(second), f"{scratch}/cache").collect()}
        assert got == {1: (2, again), 7: (2, True), 8: (None, False), 9: (0, again), 10: (3, again), 11: (3, again), 12: (0, True)}


def test_the_pipeline_keeps_one_clean_document_of_each_kind(spark):
    """Made-up documents go through the filtering stages that need no labels."""
    rnd = random.Random(9)
    texts = {i: prose(rnd, 60) for i in range(1, 9)}
    leak = prose(rnd, 30)
    rows = [*texts.items(), (20, texts[1].encode().upper().decode()), (21, texts[2] + " more"), (22, f"{prose(rnd, 20)} {leak}"), (23, "yes we can"), (3, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, leak), (2, "yes")], "item_id long, text string")
    kept = decontamination.without_leaks(near_dedup.without_near_copies(exact_dedup.without_copies(docs)), benchmark)
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == [2, 3, 4, 5, 6, 7, 8, 20, 23]


def test_words_of_a_mixed_text_get_their_own_language():
    rnd = random.Random(2)
    say = {"x": lambda n: " ".join("ka" + rnd.choice("lmn") + "o" for _ in range(n)), "y": lambda n: " ".join(rnd.choice("prt") + "ish" for _ in range(n))}
    texts = [(say[k](30), k) for k in "xy" * 10]
    field = language.train_field(*map(list, zip(*texts)))
    counts, found = field.label_words([say["x"](12) + ". " + say["y"](8), "", "12 !"])
    assert counts.tolist() == [20, 0, 0]
    assert found.argmax(axis=1).tolist() == [0] * 12 + [1] * 8
    assert field.predict(["", "12 !", say["y"](3)])[0] == ["und", "und", "y"]
    names, scores = field.predict(["\U00020bb7\U00020bb7", "\U0001d4d0\U0001d4d1", "\U0001f600"])  # rare Chinese, styled letters, a face
    assert "und" not in names[:2] and min(scores[:2]) > 0 and (names[2], scores[2]) == ("und", 0)


def test_blocks_join_the_components_that_all_pairs_join():
    """Chains, outliers and sets of different sizes, with some components known before."""
    rng = np.random.default_rng(5)
    base = rng.choice(10**12, 300, replace=False)
    sets = []
    for i in range(120):
        kept = base[rng.random(300) > rng.uniform(0, 0.3)]
        sets.append(np.unique(np.concatenate([kept, rng.choice(10**12, rng.integers(0, 60))])))
    sets += [np.array([7]), np.array([7]), np.array([8, 9])]
    known = [0 if i < 5 else i for i in range(len(sets))]
    block = pa.table({"node": range(len(sets)), "component": known, "shingles": [s.tolist() for s in sets]})

    def joined(links):
        root = list(known)
        for a, b in links:
            root = [root[b] if r == root[a] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == x) for x in root}

    def similar(a, b):
        shared = len(np.intersect1d(sets[a], sets[b]))
        return shared * 100 >= (len(sets[a]) + len(sets[b]) - shared) * 75

    found = near_dedup.block_links(block).to_pylist()
    assert all(similar(x["a"], x["b"]) for x in found)
    expected = joined((a, b) for a in range(len(sets)) for b in range(a) if similar(a, b))
    assert 1 < len(expected) < len(sets) - 5
    assert joined((x["a"], x["b"]) for x in found) == expected
