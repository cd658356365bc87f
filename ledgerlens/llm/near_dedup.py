"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature has ``PARTS`` parts of three symbols. Two signatures that differ in fewer than two
symbols for each part agree, by the pigeonhole principle, in two symbols of some part; so each
part gives three keys, one for each symbol that may differ, and documents that share a key are
candidates. At a similarity of 0.75 one pair in some millions shares none.

Keys with many documents are never paired out. Their documents are compared with a central one,
and links join them into components. What such a key then still holds in different components
is found by rare shingles instead: two sets of similarity 0.75 share one of the first quarter
of their shingles in any common order, and common shingles come last in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_documents, small_batches
from ledgerlens.session import materialize

WORDS, PERCENT, PARTS = 5, 75, 8
#: Documents of a key that are all compared with each other, and documents that make a shingle common.
FEW = 16
_ODD = np.random.default_rng(17).integers(1, 1 << 63, 3 * PARTS + WORDS, np.uint64) | np.uint64(1)
_SET = ["n_shingles", "set_a", "set_b"]
#: Columns of 64 bits each that tell for every slot of a small table whether an odd number of a set's shingles fall there.
_PARITY = [f"parity_{i}" for i in range(8)]


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words, A-Z in lower case; of all words if they are fewer."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i : i + len(runs)]) * _ODD[i]
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _keys(found: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Keys of a set's signature, and the signature with a byte for each symbol."""
    low = np.full(3 * PARTS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        low = np.minimum(low, (found[at : at + 4096, None] * _ODD[WORDS:]).min(0))
    low ^= low >> np.uint64(32)
    parts, turn = low.reshape(PARTS, 3), np.arange(3 * PARTS, dtype=np.uint64).reshape(PARTS, 3)
    pairs = (parts[:, [0, 0, 1]] * _ODD[0] ^ parts[:, [1, 2, 2]]) * _ODD[1] + turn * _ODD[2]
    return (pairs ^ pairs >> np.uint64(29)).ravel().view(np.int64), low.astype(np.uint8).tobytes()


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in batch.column("text").to_pylist()]
        signed = [_keys(found) if len(found) else (None, None) for found in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
            pa.array([int(np.bitwise_xor.reduce(x).view(np.int64)) if len(x) else 0 for x in sets], pa.int64()),
            pa.array([int((x * _ODD[3] >> np.uint64(20)).sum().view(np.int64)) if len(x) else 0 for x in sets], pa.int64()),
            pa.array([x[0] for x in signed], pa.list_(pa.int64())), pa.array([x[1] for x in signed], pa.binary())],
            ["doc_id", *_SET, "keys", "signature"])


def _write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets by the upper half of each hash, which two different shingles share once in four billion cases."""
    for batch in batches:
        sets = [(shingles(text) >> np.uint64(32)).astype("<u4").tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _close(a: Column, b: Column) -> Column:
    """Set sizes that allow the similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` (with set sizes ``n_a, n_b``) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "set_a", "set_b")))
            shared = [(n, m, len(np.intersect1d(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")))) for n, m, x, y in sizes]
            linked = pa.array([100 * both >= PERCENT * (n + m - both) for n, m, both in shared], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(linked)

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return materialize(both.select("a", "b", "n_a", "n_b", "set_a", "set_b").mapInArrow(compare, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """``id, root`` of every linked ID but the roots: the smallest ID that can be reached over ``a, b``.

    Neighbours move to the smallest ID around, in turn for larger and smaller ones, until nothing changes.
    """
    edges, before = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id <> root").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("_least")).withColumn("_least", F.least("id", "_least"))
        wide = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("_least").alias("root")).distinct()
        least = wide.groupBy("id").agg(F.min("root").alias("_least"))
        near = wide.join(least, "id").select(F.col("root").alias("id"), F.col("_least").alias("root")).where("id <> root")
        edges = materialize(near.unionByName(least.withColumnRenamed("_least", "root")).distinct(), "component-links")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first())
        if state == before:
            return edges
        before = state


def _first_pairs(few: DataFrame, crowded: DataFrame) -> DataFrame:
    """Candidates of keys with few documents, and each document of the others with its key's ``hub``."""
    few = few.select("key", "id", "n", "signature")
    pairs = few.alias("x").join(few.alias("y"), "key").where("x.id < y.id").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"), F.col("x.signature").alias("s_a"), F.col("y.signature").alias("s_b"))
    many = crowded.where(F.col("id") != F.col("hub.id")).select(
        F.col("hub.id").alias("a"), F.col("id").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b"), F.col("hub.signature").alias("s_a"), F.col("signature").alias("s_b"))
    pairs = pairs.unionByName(many).where(_close(F.col("n_a"), F.col("n_b"))).distinct()
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(3 * PARTS)), lambda i: F.substring("s_a", i, F.lit(1)) == F.substring("s_b", i, F.lit(1))))
    # Of similar pairs one in 300 million agrees in fewer symbols.
    return pairs.where(equal > PARTS // 2).select("a", "b", "n_a", "n_b")


def _common_shingles(sets: DataFrame) -> DataFrame:
    """``id, common`` of the sets that hold shingles which more than a few sets have: these shingles, rarest first."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.frombuffer(x, "<u4")).astype(np.int64) for x in batch.column("shingles").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(), np.array([len(x) for x in found], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["id", "shingle"])

    rows = sets.select("id", "shingles").mapInArrow(split, "id long, shingle long")
    # Written, so that Spark can split the shingles that very many sets have when it joins them.
    counts = materialize(rows.groupBy("shingle").agg(F.count("*").alias("many")).where(F.col("many") > FEW), "common-shingles")
    ordered = F.sort_array(F.collect_list(F.struct("many", "shingle"))).getField("shingle")
    return rows.join(counts, "shingle").groupBy("id").agg(ordered.alias("common"))


def _rest_pairs(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidates among ``id, n, root`` in different components, by the first quarter of their shingles.

    ``most`` counts a shingle and those after it, and so bounds what two sets share that first
    meet there. Slots of different parity each hold a shingle that only one of the sets has.
    """
    rest = materialize(rest.join(sets, "id"), "unsettled-sets")
    rest = rest.join(_common_shingles(rest), "id", "left")

    def first_quarter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, most, documents = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for key, n, root, content, common in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "root", "shingles")), batch.column("common")):
                found = np.unique(np.frombuffer(content, "<u4"))
                late = common.values.to_numpy() if common.is_valid else np.zeros(0, np.int64)
                first = np.concatenate([np.setdiff1d(found.astype(np.int64), late, assume_unique=True), late])[: n - -(-n * PERCENT // 100) + 1]
                shingle.append(first)
                most.append(n - np.arange(len(first)))
                slots = np.bincount(found % (64 * len(_PARITY)), minlength=64 * len(_PARITY))
                documents.append([key, n, root, *np.packbits(slots & 1 == 1).view(np.int64)])
            table = np.array(documents, np.int64).reshape(-1, 3 + len(_PARITY))
            repeated = np.repeat(table, np.array([len(x) for x in shingle[1:]], np.int64), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (np.concatenate(shingle), np.concatenate(most), *repeated.T)],
                                             ["shingle", "most", "id", "n", "root", *_PARITY])

    rows = materialize(rest.mapInArrow(first_quarter, ", ".join(f"{c} long" for c in ("shingle", "most", "id", "n", "root", *_PARITY))), "first-shingles")
    # Of a pair in different components one at least is outside the shingle's largest one.
    largest = (rows.groupBy("shingle", "root").count().groupBy("shingle")
               .agg(F.max_by("root", "count").alias("largest"), F.count("*").alias("roots")).where("roots > 1").drop("roots"))
    split = materialize(rows.join(largest, "shingle"), "split-shingles")
    both = F.col("x.n") + F.col("y.n")
    different = reduce(Column.__add__, [F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in _PARITY])
    pairs = split.where("root <> largest").alias("x").join(split.alias("y"), "shingle").where("x.root <> y.root").where(
        (F.least("x.most", "y.most") * (100 + PERCENT) >= both * PERCENT) & (different * (100 + PERCENT) <= both * (100 - PERCENT)))
    first = F.col("x.id") < F.col("y.id")
    pick: Callable[[str, str, str], Column] = lambda one, other, name: F.when(first, F.col(one)).otherwise(F.col(other)).alias(name)
    return pairs.select(pick("x.id", "y.id", "a"), pick("y.id", "x.id", "b"), pick("x.n", "y.n", "n_a"), pick("y.n", "x.n", "n_b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if they share at least 75 of 100 of their distinct five-word shingles,
    and the smallest ID that can be reached over links names the component and is kept. Texts
    without words, null ones too, are linked with nothing. Rows without ID are
    linked with nothing either and are kept; rows that repeat an ID are kept or dropped together.
    """
    small_batches(documents.sparkSession)
    signed = materialize(_texts(documents).mapInArrow(_sign, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, signature binary"), "signatures")
    # Equal sets are one from here on.
    sets = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*_SET)
                       .agg(F.min("doc_id").alias("id"), F.min_by(F.struct("keys", "signature"), "doc_id").alias("of")), "different-sets")
    rows = sets.select(F.explode("of.keys").alias("key"), "id", F.col("n_shingles").alias("n"), "of.signature")
    keys = rows.groupBy("key").agg(F.count("*").alias("many")).where("many > 1")
    shared = materialize(rows.join(keys, "key"), "shared-keys")
    crowded = shared.where(F.col("many") > FEW)
    # The document in the middle of a group shares the most keys with the others.
    middle = crowded.join(crowded.groupBy("id").agg(F.sum("many").alias("company")), "id")
    hubs = middle.groupBy("key").agg(F.max_by(F.struct("id", "n", "signature"), F.struct("company", "id")).alias("hub"))
    pairs = materialize(_first_pairs(shared.where(F.col("many") <= FEW), crowded.join(hubs, "key")), "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(crowded.select("id")).distinct()
    texts = materialize(_texts(documents).join(wanted, "doc_id", "left_semi").mapInArrow(_write_sets, "id long, shingles binary"), "shingle-sets").dropDuplicates(["id"])
    links = _confirm(pairs, texts)
    roots = components(links)
    placed = crowded.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    unsettled = placed.groupBy("key").agg((F.min("root") != F.max("root")).alias("open")).where("open")
    rest = materialize(placed.join(unsettled, "key", "left_semi").select("id", "n", "root").distinct(), "unsettled-documents")
    if not rest.isEmpty():
        more = _confirm(_rest_pairs(rest, texts), texts)
        roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(more))
    groups = sets.join(roots, "id", "left").select(*_SET, F.coalesce("root", "id").alias("_root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_root", "doc_id"))
    return (signed.join(groups, _SET, "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicates(read_documents(spark, folder))
