"""Shared beginnings of conversations, as a trie of their turns.

Conversations are cut into shards by ID. A shard keeps vertical bitmaps: for each position and turn,
the set of its conversations with that turn there, as the bits of one integer. Starting from all of
them, a depth-first walk intersects the members of a node with the bitmap of a next turn and gets a child;
counting bits gives its size. Nodes of different shards are the same if their paths have the same
digest, so a beginning that a third of all conversations share is one row for each shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import WORD
from ledgerlens.session import materialize

ROOT = bytes(16)
NODE_SCHEMA = "key binary, depth int, words long, ancestors array<binary>, conv_id long, n_convs long, ends binary"
_NODE = pa.schema([("key", pa.binary()), ("depth", pa.int32()), ("words", pa.int64()), ("ancestors", pa.list_(pa.binary())),
                   ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.binary())])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: turns numbered from 1 by ``turn``, null first.

    Null roles and texts become empty. Rows of one turn are ordered by role and text; repeated rows all count.
    """
    turns = conversations.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.withColumn("position", F.row_number().over(order)).select("conv_id", "position", "role", "text")


def _members(bits: int, ids: list[int]) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield ids[low.bit_length() - 1]
        bits ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Trie nodes (see ``NODE_SCHEMA``) of some conversations: ascending IDs, and digest and words of each one's turns.

    ``ancestors`` are those 1, 2, 4, ... levels up. ``ends`` are the IDs of members without a further turn, comma-joined.
    """
    with_turn: list[dict[bytes, int]] = [defaultdict(int) for _ in range(max(map(len, turns), default=0))]
    with_length: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        with_length[len(conversation)] |= 1 << i
        for postings, (turn, _) in zip(with_turn, conversation):
            postings[turn] |= 1 << i
    path: list[bytes] = []
    open_nodes = [((1 << len(ids)) - 1, 0, ROOT, 0)]
    while open_nodes:
        members, depth, key, words = open_nodes.pop()
        path[depth:] = [key]
        ended = members & with_length.get(depth, 0)
        up = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        ends = ",".join(map(str, _members(ended, ids))).encode() if ended else None
        yield key, depth, words, up, ids[(members & -members).bit_length() - 1], members.bit_count(), ends
        rest = members ^ ended
        while rest:
            turn, words = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & with_turn[depth][turn]
            rest ^= child
            open_nodes.append((child, depth + 1, xxhash.xxh3_128_digest(key + turn), words))


def _shards(batches: Iterator[pa.RecordBatch], conversations: int, most_turns: int) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0

    def nodes() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard_nodes(ids, turns):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _NODE.types)], schema=_NODE)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _NODE.types)], schema=_NODE)

    for batch in batches:
        for conv_id, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "words"))):
            if not ids or ids[-1] != conv_id:
                if len(ids) == conversations or held >= most_turns:
                    yield from nodes()
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, words))
                held += 1
    if ids:
        yield from nodes()


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's comma-joined lists, which come one after another."""
    key, digest, done = None, None, []
    for batch in batches:
        for row_key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if row_key == key:
                digest.update(b"," + ends)
                continue
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest = row_key, hashlib.sha256(ends)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["key", "ends_sha256"])
        done = []
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, shard_conversations: int = 4096, shard_turns: int = 1 << 18) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id, position, role, text``. A row without position is no turn: it makes a conversation
    without any known. Rows without ``conv_id`` belong to no conversation. An empty table gives an empty result.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, nodes
    without children in the subtree; ``saved_tokens``, the words of each last turn in the subtree times its members but one;
    ``ends_sha256`` over the IDs of members that end there. One task sees the turns of a whole conversation as digests,
    and one task hashes the IDs that end at a node, as a stream.
    """
    spark = turns.sparkSession
    text = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    hashed = materialize(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "position", F.when(F.col("position").isNotNull(), F.unhex(F.md5(text))).alias("turn"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "turn-digests")
    shards = materialize(hashed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "turn", "words")
                         .mapInArrow(lambda batches: _shards(batches, shard_conversations, shard_turns), NODE_SCHEMA), "shard-nodes")
    ends = (shards.where("ends is not null").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
            .select("key", "ends").mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    nodes = materialize(shards.groupBy("key").agg(F.any_value(F.struct("depth", "words", "ancestors")).alias("_same"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
                        .select("key", "_same.*", "conv_id", "n_convs"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("ancestors")[0].alias("key")).agg(F.count("*").alias("n_children"))
    sums = materialize(nodes.join(children, "key", "left").fillna(0, ["n_children"])
                       .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                       .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "subtrees")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for level in range(deepest.bit_length()):
        # So far a sum reaches 2^level - 1 levels down; those of the nodes 2^level below double its reach.
        below = (sums.where(F.size("ancestors") > level).groupBy(F.col("ancestors")[level].alias("key"))
                 .agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved")))
        sums = materialize(sums.join(below, "key", "left").withColumn("n_leaves", F.col("n_leaves") + F.coalesce("_leaves", F.lit(0)))
                           .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).drop("_leaves", "_saved"), "subtrees")
    parents = sums.where("n_children > 0").select(F.col("key").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    return (sums.withColumn("_parent", F.when(F.col("depth") > 0, F.col("ancestors")[0])).join(parents, "_parent", "left").join(ends, "key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
