"""Near-identical documents joined through a matrix of keys and groups.

A document's tokens are its distinct runs of three words. Documents that look
alike are put into one group, which is known by the union of its tokens. The hash
range of the tokens is cut into more parts than two similar documents have
differences, so at least one part is equal in both, and a key made of its tokens
leads each of them to the other's group. The group is opened only if it holds as
many of the document's keys as a similar member must, and its members are compared
only if their union holds enough of the document's tokens.

Only links that join components are kept, so a document never visits a group
whose members all belong to its own component. Groups have a bounded size: a
cluster of copies of any size is dealt into many of them, which are first joined
through one member each.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.components import components
from ticketflow.llm.shingles import mixed, set_column, shingle_sets
from ticketflow.llm.storage import stored
from ticketflow.session import table

WORDS = 3
#: Documents are linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 90
#: Sets below this size are similar to nothing but equal sets.
SMALLEST = 9
#: Tokens of the members of a group, on average, and of the visitors that one task compares with it.
GROUP_TOKENS = 500_000
#: A key is frequent when it makes up more than one in this many.
MOST_FREQUENT = 1_000
#: Largest sizes of the ranges within which sets are cut into equally many parts.
SIZE_LIMITS = [17]
while SIZE_LIMITS[-1] < 1 << 40:
    SIZE_LIMITS.append(SIZE_LIMITS[-1] * 3 // 2)
#: Sets of up to this many parts are cut again when a part is empty.
FEW_PARTS = 32
#: Columns of a node's visit to a group; it is `inside` if the node is a member.
VISIT = ["home", "part", "node", "n", "component", "inside"]
#: Bits that mark the documents whose full sets are needed.
SLOTS = 1 << 24


def most_differences(n: int, m: int) -> int:
    """How many tokens two similar sets of n and m tokens do not share, at most."""
    return (n + m) * (100 - SIMILAR) // (100 + SIMILAR)


def part_keys(tokens: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Keys of a sorted set of tokens, and how many of them, even and odd ones, a similar set has at least.

    Every similar set has that many of the even keys or of the odd ones. Keys are
    even or odd by the size range for which the set was cut.

    A set takes the parts of its own size range, and those of the range below if
    a similar set can lie there. Empty parts have no key, as they would lead to
    very many sets. If the only equal parts of two sets are empty, both see that
    a part is empty and are cut anew by other hashes, until no part is. With more
    than FEW_PARTS parts this is left out: that all parts but empty ones differ
    then has a chance below 1 in 10**12.
    """
    if len(tokens) < SMALLEST:
        return tokens[:0], [1, 1]
    n, keys, fewest = len(tokens), [], [1, 1]
    own = bisect_left(SIZE_LIMITS, n)
    below = own > 0 and n * SIMILAR <= SIZE_LIMITS[own - 1] * 100
    for size_range in range(own - below, own + 1):
        limit = SIZE_LIMITS[size_range]
        parts = most_differences(limit, limit * 100 // SIMILAR) + 1
        borders = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 63) // parts)
        values, cut = tokens, 0
        while True:
            at = np.append(np.searchsorted(values, borders), len(values))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values), dtype=np.uint64)])
            names = mixed(np.arange(parts, dtype=np.uint64) + np.uint64((size_range << 48) + (cut << 40)))
            filled = at[1:] > at[:-1]
            found = mixed(sums[at[1:]] - sums[at[:-1]] + names)[filled] >> np.uint64(2)
            keys.append(found * np.uint64(2) + np.uint64(size_range % 2))
            if not cut:
                differences = most_differences(n, min(limit, n) if size_range < own else n * 100 // SIMILAR)
                fewest[size_range % 2] = max(1, int(filled.sum()) - differences)
            if parts > FEW_PARTS or filled.all():
                break
            cut += 1
            values = np.sort(mixed(tokens + np.uint64(cut)) >> np.uint64(1))
    return np.concatenate(keys), fewest


def token_sets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, digest of the set, and its part keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                sizes, digests, keys, fewest = [], [], [], []
                for tokens in shingle_sets(batch["text"], WORDS):
                    sizes.append(len(tokens))
                    digests.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                    found, least = part_keys(tokens)
                    keys.append(found)
                    fewest.append(least)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), set_column(keys), pa.array(fewest, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "keys", "fewest"],
                )

    columns = "doc_id long, n_shingles long, digest binary, keys array<long>, fewest array<long>"
    return docs.select("doc_id", "text").mapInArrow(read, columns)


def full_sets(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """All tokens of every document in `lists`, and of a few others: node, tokens.

    The documents are marked in a bitmap of fixed size, so their texts are picked
    where they are read and never shuffled.
    """
    slot = F.pmod(F.xxhash64("node"), F.lit(SLOTS)) + 1
    bits = lists.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    size = 1 << 12  # bytes in one of Spark's bitmaps
    packed = np.zeros((-(-SLOTS // (8 * size)), size), np.uint8)
    for row in bits.collect():  # SLOTS bits in all
        packed[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(packed.ravel(), bitorder="little").astype(bool)
        for whole in batches:
            whole = whole.filter(pa.array(marked[whole["slot"].to_numpy()]))
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], set_column(list(shingle_sets(batch["text"], WORDS)))], ["node", "tokens"])

    wanted = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS)).alias("slot"))
    return wanted.mapInArrow(read, "node long, tokens array<long>")


def frequent_keys(nodes: DataFrame) -> DataFrame:
    """Keys that would crowd a task, at most MOST_FREQUENT: key, and in `frequent` about how many nodes have it.

    One node in 100 tells which they are. Others may go unnoticed: that costs time, not links.
    """
    some = nodes.where(F.pmod(F.xxhash64("node"), F.lit(100)) == 0)
    least = (some.agg(F.sum(F.size("keys"))).first()[0] or 0) // MOST_FREQUENT + 10
    counts = some.select(F.explode("keys").alias("key")).groupBy("key").count().where(F.col("count") > least)
    return stored(counts.select("key", (F.col("count") * 100).alias("frequent")), "frequent-keys")


def shared_keys(nodes: DataFrame) -> DataFrame:
    """The keys that several nodes have: key, node, n, fewest, held. `nodes` has node, n, keys and fewest.

    `held` tells how many nodes have the key, of frequent ones about how many.
    Keys of nodes that share fewer than a similar set would have are left out.
    """
    keys = nodes.select("node", "n", "fewest", F.explode("keys").alias("key"))
    keys = keys.withColumn("fewest", F.get("fewest", (F.col("key") % 2).cast("int"))).join(F.broadcast(frequent_keys(nodes)), "key", "left")
    # A key is counted where its rows meet. The rows of frequent ones are spread over many tasks.
    spread = F.when(F.col("frequent").isNotNull(), F.pmod(F.xxhash64("node"), F.lit(MOST_FREQUENT)))
    held = keys.withColumn("held", F.count("*").over(Window.partitionBy("key", spread)))
    held = held.withColumn("held", F.coalesce("frequent", "held"))
    shared = held.where("held > 1").select("key", "node", "n", "fewest", "held")
    return shared.withColumn("shared", F.count("*").over(Window.partitionBy("node", F.col("key") % 2))).where("shared >= fewest").drop("shared")


def common_homes(lists: DataFrame, group_tokens: int) -> DataFrame:
    """The home of every node in `lists`: node, n, home.

    It is the most common of the node's keys. So a key that many nodes have leads
    to few homes: only keys at least as common can be homes of these nodes. Homes
    that are linked by shared keys become one if they fit into one group together.
    """
    homes = lists.groupBy("node", "n").agg(F.max(F.struct("held", "key")).alias("most"))
    homes = stored(homes.select("node", "n", F.col("most.key").alias("home")), "homes")
    meetings = lists.select("key", "node").join(homes.select("node", "home"), "node").select("key", "home").distinct()
    links = meetings.select("home", F.min("home").over(Window.partitionBy("key")).alias("least"))
    linked = components(links).select(F.col("node").alias("home"), "component")
    sizes = homes.groupBy("home").agg(F.sum("n").alias("tokens")).join(linked, "home")
    small = sizes.groupBy("component").agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") <= group_tokens)
    merged = sizes.select("home", "component").join(small.select("component"), "component")
    return homes.join(merged, "home", "left").select("node", "n", F.coalesce("component", "home").alias("home"))


def dealt_into_groups(nodes: DataFrame, group_tokens: int) -> DataFrame:
    """Deal the nodes of every home into parts of bounded size, which are the groups: adds `part`."""
    parts = nodes.groupBy("home").agg(F.ceil(F.sum("n") / group_tokens).alias("parts"))
    return nodes.join(parts, "home").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).drop("parts")


def key_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The matrix of keys and groups: key, home, part for every group where a key occurs."""
    return lists.select("key", "node").join(groups.select("node", "home", "part"), "node").select("key", "home", "part").distinct()


def qualifying(meetings: DataFrame) -> DataFrame:
    """The visits (VISIT) of nodes to groups that hold enough of their keys for a member to be similar."""
    enough = meetings.withColumn("inside", F.lit(False)).groupBy(*VISIT, "fewest").count().where("count >= fewest")
    return enough.select(*VISIT).distinct()


def open_group(visitors: pa.Table, members: pa.Table) -> pa.Table:
    """Links (a, b) from visitors of a group to similar members, as far as they join components.

    Both have node, component and tokens. Members that are `inside` visit, too,
    and are compared with the members of larger id.
    """
    if not len(members):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    nodes, component = members["node"].to_numpy(), members["component"].to_numpy().copy()
    sets = members["tokens"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    tokens, owners = sets.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), sizes)
    order = np.argsort(tokens, kind="stable")
    owners = owners[order]
    union, first = np.unique(tokens[order], return_index=True)
    held = np.diff(np.append(first, len(order)))  # members that hold each token of the union

    def holders(at: np.ndarray) -> np.ndarray:
        n = held[at]
        return owners[np.repeat(first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]

    links, joined = [], {}
    parties = [(visitors, False), (members.filter(members["inside"]), True)]
    for node, own, mine, inside in chain(*(zip(p["node"].to_pylist(), p["component"].to_pylist(), p["tokens"], repeat(i)) for p, i in parties)):
        mine = mine.values.to_numpy()
        while own in joined:
            own = joined[own]
        at = np.minimum(np.searchsorted(union, mine), len(union) - 1)
        at = at[union[at] == mine]
        if len(at) * 100 < len(mine) * SIMILAR:
            continue  # no member can be similar
        spare = len(mine) * (100 - SIMILAR) // 100 - (len(mine) - len(at))
        at = at[np.argsort(held[at], kind="stable")]
        near = np.unique(holders(at[: spare + 1]))
        near = near[(component[near] != own) & ((nodes[near] > node) if inside else True)]
        near = near[np.minimum(sizes[near], len(mine)) * 100 >= np.maximum(sizes[near], len(mine)) * SIMILAR]
        if not len(near):
            continue
        shared = np.bincount(holders(at), minlength=len(nodes))[near]
        for m in near[shared * 100 >= (sizes[near] + len(mine) - shared) * SIMILAR].tolist():
            theirs = int(component[m])
            if theirs != own:
                links.append((node, int(nodes[m])))
                component[component == own] = theirs
                joined[own], own = theirs, theirs
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def visit(visits: DataFrame, placed: DataFrame, sets: DataFrame, group_tokens: int) -> DataFrame:
    """Open the groups of `visits` (VISIT) and return the links found. Members visit from where they are."""
    group = ["home", "part"]
    shares = visits.groupBy(*group).agg(F.ceil(F.sum("n") / group_tokens).alias("shares"), F.max("inside").alias("within"))
    share = F.pmod(F.xxhash64("node"), "shares").alias("share")
    visitors = visits.where(~F.col("inside")).join(shares, group).select(*group, share, "node", "component").join(sets, "node")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")
    members = placed.join(shares, group).select(*group, every, "node", "component", "within", share.alias("own"))
    members = members.select(*group, "share", "node", "component", (F.col("within") & (F.col("share") == F.col("own"))).alias("inside")).join(sets, "node")
    members = members.select(*[F.col(c).alias(c) for c in members.columns])  # columns of their own, as both sides read `sets`
    keys = [*group, "share"]
    return stored(visitors.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(open_group, "a long, b long"), "group-links")


def joined_groups(lists: DataFrame, sets: DataFrame, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Components of similar nodes that meet in `lists` (key, node, n, fewest, held): node, component.

    Nodes that share keys mostly have one home. The members of a group are compared
    with each other, and one member of every group with the other groups.
    """
    group = ["home", "part"]
    elsewhere = F.struct(*group) != F.col("own")
    homes = stored(dealt_into_groups(common_homes(lists, group_tokens), group_tokens).withColumn("component", F.col("node")), "groups")
    matrix = stored(key_groups(lists, homes), "key-groups")
    crowds = homes.groupBy(*group).agg(F.count("*").alias("members"), F.min(F.struct(F.xxhash64("node"), "node")).alias("hub"))
    crowds = stored(crowds.select(*group, "members", "hub.node"), "group-hubs")
    inside = homes.join(crowds.where("members > 1").select(*group), group).withColumn("inside", F.lit(True)).select(*VISIT)
    hubs = lists.join(crowds.select("node", F.struct(*group).alias("own")), "node").join(matrix, "key").where(elsewhere)
    hubs = qualifying(hubs.withColumn("component", F.col("node")))
    links = visit(stored(inside.unionByName(hubs), "first-visits"), homes, sets, group_tokens)
    found = components(links)

    # What is still apart lies in different groups: the nodes of the smaller component visit the groups of the larger one.
    placed = homes.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed.join(placed.groupBy("component").agg(F.count("*").alias("size")), "component"), "joined-groups")
    largest = placed.groupBy(*group).agg(F.max(F.struct("size", "component")).alias("largest"))
    rest = lists.select("key", "node", "fewest").join(placed.select("node", "n", "size", "component", F.struct(*group).alias("own")), "node")
    rest = rest.join(matrix.join(largest, group), "key").where(elsewhere & (F.struct("size", "component") < F.col("largest")))
    rest = stored(qualifying(rest), "last-visits")
    if rest.isEmpty():
        return found
    more = visit(rest, placed, sets, group_tokens)
    return found if more.isEmpty() else components(links.unionByName(more))


def join_documents(docs: DataFrame, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    `docs` has doc_id and text; other columns are ignored. Null texts and texts
    without words have no tokens and link with nothing. Equal sets are compared
    once. Rows that repeat a doc_id are one document.
    """
    read = stored(token_sets(docs), "token-sets")
    classes = stored(read.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("members")), "token-classes")
    # Copies are fewer than other documents, so leaving them out rarely takes a shuffle of all keys.
    copies = read.select("doc_id", "digest").join(classes.where("members > 1"), "digest").where("doc_id <> node").select("doc_id")
    nodes = read.where(F.col("n_shingles") >= SMALLEST).join(stored(copies, "copies"), "doc_id", "left_anti")
    nodes = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "keys", "fewest")
    lists = stored(shared_keys(nodes), "shared-keys")
    sets = stored(full_sets(docs, lists), "full-token-sets")
    found = joined_groups(lists, sets, group_tokens)
    placed = stored(classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component")), "class-components")
    return read.select("doc_id", "n_shingles", "digest").join(placed, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-identical documents of every document."""
    return join_documents(table(spark, folder, "documents"))
