"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node of depth d stands for all conversations that begin with the same d turns.
The trie is built from its deepest level up.  Each level joins the conversations
that end there with the nodes left over from the level below, which have just
lost their last turn, and groups equal ones; that one grouping both finds the
nodes and adds up what lies under them.  The last turns of a conversation, as far
as no other one shares them, are nodes of their own and are stripped at once, so
a single very long conversation doesn't take a step for each of its turns.

Conversations are compared by chained 128-bit hashes: the hash of the first d
turns is made of the hash of the first d - 1 and of turn d.  So a level never
looks at a text, and only hashes are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.llm.common import stored
from probelens.session import scratch_path

ROOT = bytes(16)
# Hash and code points of the first turns, for 0 turns and more.
PATH = "array<struct<key: binary, chars: bigint>>"
# Parents that are broadcast, at most, because they have more children than others.
LARGE_PARENTS = 500_000


def gather_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv_id, turns) of every conversation in a table with one row for each turn.

    Turns are ordered by number, null first, then by role and text.  A null role
    or text becomes empty.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return (rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def _path(turns: Column) -> Column:
    def chain(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in columns:
            flat = batch.flatten()
            roles, texts = (pc.struct_field(flat, [i]).fill_null("") for i in (0, 1))
            turn = zip(roles.cast(pa.binary()).to_pylist(), texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist())
            offsets, keys, chars = [0], [], []
            for length in batch.value_lengths().fill_null(0).to_pylist():
                key, total = ROOT, 0
                keys.append(key)
                chars.append(total)
                for _ in range(length):
                    said_by, said, n = next(turn)
                    key = hashlib.blake2b(b"%b%d:%b%b" % (key, len(said_by), said_by, said), digest_size=16).digest()
                    total += n
                    keys.append(key)
                    chars.append(total)
                offsets.append(len(keys))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(chars, pa.int64())], ["key", "chars"]))

    return F.arrow_udf(chain, PATH).asNondeterministic()(turns)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with one key as single rows, their ids joined by commas."""
    for batch in batches:
        keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        runs = list(zip(starts, [*starts[1:], len(keys)]))
        first = batch.take(pa.array(starts, pa.int64()))
        yield pa.RecordBatch.from_pydict({
            **{name: first.column(name) for name in ("key", "conv_id", "path")},
            "n_convs": [b - a for a, b in runs], "ids": [",".join(map(str, ids[a:b])) for a, b in runs]})


def _shared_turns(one: list, other: list) -> int:
    """Turns with which two paths begin alike; both contain the root."""
    low, high = 0, min(len(one), len(other)) - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[middle] == other[middle] else (low, middle - 1)
    return low


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, with the SHA-256 of all its ids; runs are hashed as they come, never put together.

    shared is the number of turns that a neighbour in sorted order has too.  The
    first and the last row don't know one of their neighbours: they are marked.
    """
    def row(first: dict, digest, before: int | None, after: int | None) -> dict:
        return {"conv_id": first["conv_id"], "path": first["path"], "n_convs": first["n_convs"], "ends_sha256": digest.hexdigest(),
                "shared": max(before or 0, after or 0), "edge": before is None or after is None}

    schema = pa.schema([("conv_id", pa.int64()), ("path", pa.list_(pa.struct([("key", pa.binary()), ("chars", pa.int64())]))),
                        ("n_convs", pa.int64()), ("ends_sha256", pa.string()), ("shared", pa.int32()), ("edge", pa.bool_())])
    first, digest, before = None, None, None
    for batch in batches:
        done = []
        for run in batch.to_pylist():
            if first is not None and run["key"] == first["key"]:
                digest.update(b"," + run["ids"].encode())
                first["n_convs"] += run["n_convs"]
                continue
            if first is not None:
                after = _shared_turns(first["path"], run["path"])
                done.append(row(first, digest, before, after))
                before = after
            first, digest = run, hashlib.sha256(run["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if first is not None:
        yield pa.RecordBatch.from_pylist([row(first, digest, before, None)], schema)


def _distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations with equal turns as one row, with the number of turns that it shares with any other.

    Sorting by hash and id deals the copies of one conversation to many tasks,
    which shorten them to a few rows of joined ids.
    """
    spark = conversations.sparkSession
    rows = stored(conversations.select("conv_id", F.element_at("path", -1)["key"].alias("key"), "path"), "conversations")
    runs = stored(rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        _join_ids, f"key binary, conv_id long, path {PATH}, n_convs long, ids string"), "runs")
    found = stored(runs.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _digest_ids, f"conv_id long, path {PATH}, n_convs long, ends_sha256 string, shared int, edge boolean"), "distinct")
    # Rows at the edges of tasks, two for each task at most, are neighbours of each other.
    edges = sorted([bytes(k) for k in r["keys"]] for r in found.where("edge").select(F.col("path.key").alias("keys")).collect())
    shared = [_shared_turns(a, b) for a, b in zip(edges, edges[1:])]
    known = spark.createDataFrame([(path[-1], max(near)) for path, near in zip(edges, zip([0, *shared], [*shared, 0]))],
                                  "key binary, beyond int")
    return (found.withColumn("key", F.element_at("path", -1)["key"]).join(F.broadcast(known), "key", "left")
            .select("conv_id", "path", "n_convs", "ends_sha256", F.greatest("shared", "beyond").alias("shared")))


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Add the smallest member of each node's parent.

    Parents with very many children are few, as every node is a child once.
    They are broadcast, so that their children needn't meet in one task.
    """
    many = max(100, nodes.count() // LARGE_PARENTS)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    others = parents.where(F.col("n_children") <= many).drop("n_children")
    return nodes.join(large, "parent").unionByName(nodes.join(large, "parent", "left_anti").join(others, "parent", "left"))


def conversation_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The nodes of the prefix trie of ``conversations``, one row each.

    ``turns`` is an array of (role, text) structs; see ``gather_turns``.  A null
    array has no turns, and a null role or text is an empty one.  Every row is
    one conversation, also if its id repeats; rows with a null id are left out.
    Other columns are ignored.  Without conversations there are no nodes.

    Returns, for each node:

    * key, parent: hashes of its turns and of its parent's, null for the root
    * depth: number of turns
    * conv_id, parent_conv_id: smallest member, and that of the parent
    * n_convs: its members, the conversations that begin with these turns
    * n_children, n_leaves: its children, and the nodes without children under
      it, itself included
    * saved_tokens: code points that its subtree saves by keeping each shared
      turn's text once
    * ends_sha256: SHA-256 of the ids of the members without further turns, in
      order and joined by commas

    It takes as many steps as the longest beginning that two different
    conversations share has turns.
    """
    spark = conversations.sparkSession
    paths = conversations.select(F.col(conv_id).cast("long").alias("conv_id"), _path(F.col(turns)).alias("path")).dropna(subset="conv_id")
    distinct = _distinct_conversations(paths).withColumn("turns", F.size("path") - 1)
    alone, zero = F.col("shared") < F.col("turns"), F.lit(0).cast("long")

    def chars(start: Column, end: Column) -> Column:
        return F.get("path", end)["chars"] - F.get("path", start)["chars"]

    # Where a conversation meets others: as an ended one, or as the child that its own last turns leave behind.
    folder, own = scratch_path(spark, "trie"), scratch_path(spark, "conversations")
    (distinct.select(
        F.slice("path", F.lit(1), F.col("shared") + 1).alias("path"), "conv_id", "n_convs", alone.cast("long").alias("n_children"),
        alone.cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * chars(F.col("shared"), F.col("turns"))).alias("saved_tokens"),
        F.when(~alone, F.col("ends_sha256")).alias("ends_sha256"), F.col("shared").alias("depth"))
     .write.partitionBy("depth").parquet(own))
    node = f"path {PATH}, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    arriving = spark.read.schema(f"{node}, depth int").parquet(own)
    deepest = arriving.agg(F.max("depth")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], f"key binary, parent binary, {node}, depth long, parent_conv_id long").drop("path")
    nothing, below = F.sha2(F.lit(b""), 256), None
    for depth in range(deepest, -1, -1):
        rows = arriving.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            rows = rows.unionByName(below.select(
                F.slice("path", 1, depth + 1).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256")))
        nodes = rows.groupBy(F.element_at("path", -1)["key"].alias("key")).agg(
            F.any_value("path").alias("path"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
        last = chars(F.lit(depth - 1), F.lit(depth)) if depth else zero
        nodes.select(
            "key", (F.get("path", F.lit(depth - 1))["key"] if depth else F.lit(None).cast("binary")).alias("parent"), "path", "conv_id",
            "n_convs", "n_children", F.greatest("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * last).alias("saved_tokens"),
            F.coalesce("ends_sha256", nothing).alias("ends_sha256")).write.parquet(f"{folder}/depth={depth}")
        below = spark.read.schema(f"key binary, parent binary, {node}").parquet(f"{folder}/depth={depth}")

    # The turns that a conversation shares with no other: a chain of nodes.
    chain = F.transform(F.sequence(F.col("shared") + 1, F.col("turns")), lambda i: F.struct(
        F.get("path", i)["key"].alias("key"), F.get("path", i - 1)["key"].alias("parent"), i.cast("long").alias("depth"),
        (i < F.col("turns")).cast("long").alias("n_children"),
        ((F.col("n_convs") - 1) * chars(i - 1, F.col("turns"))).alias("saved_tokens"),
        F.when(i == F.col("turns"), F.col("ends_sha256")).otherwise(nothing).alias("ends_sha256")))
    tails = (distinct.where(alone).select("conv_id", "n_convs", F.lit(1).cast("long").alias("n_leaves"), F.explode(chain).alias("node"))
             .select("node.*", "conv_id", "n_convs", "n_leaves"))
    inner = spark.read.schema(f"key binary, parent binary, {node}, depth long").parquet(folder).drop("path")
    return _with_parent(inner.unionByName(tails))
