"""Removes long passages that occur more than once, found with suffix arrays.

A window is a string of ``WINDOW`` bytes. The starts of a text's windows are cut into pieces at places
that the text around them determines, so equal windows lie in pieces at the same offset. All
windows of a piece share a core, nearly as long as a window; pieces whose core occurs nowhere else are
settled. The others are brought together by core, which stands in as its digest between what the
windows add on both sides. A suffix array of these short strings has equal windows side by side.

Cores in very many places don't go to one task: their different pieces are written out as single
windows, and these are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.suffix_array import common_prefixes, suffix_array
from ledgerlens.llm.texts import read_documents, small_batches
from ledgerlens.session import materialize

WINDOW = 400
#: Windows of a piece, at most: their repeats are the bits of a long.
PIECE = 64
CORE = WINDOW - PIECE + 1
#: A window as it is sorted: its core as eight bytes, and what surrounds the core.
SHORT = PIECE - 1 + 8
GRAM = 16
_ODD = np.random.default_rng(23).integers(1, 1 << 63, 2, np.uint64) | np.uint64(1)


def _least_grams(text: np.ndarray) -> np.ndarray:
    """For each window of ``text`` the place of its least 16-byte string in the order of their hashes, the first of equals."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((len(text),), "<u8", padded, strides=(1,))
    grams = len(text) - GRAM + 1
    hashes = (words[:grams] * _ODD[0]) ^ (words[8 : 8 + grams] + _ODD[1])
    hashes ^= hashes >> np.uint64(29)
    hashes *= _ODD[1]
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(grams, dtype=np.uint64)
    # The least of a range is that of a block's end and the next one's beginning.
    span = WINDOW - GRAM + 1
    blocks = np.full(-(-grams // span) * span, np.iinfo(np.uint64).max, np.uint64)
    blocks[:grams] = ranked
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, 1).reshape(-1)
    windows = len(text) - WINDOW + 1
    return (np.minimum(ahead[:windows], behind[span - 1 : span - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_windows(texts: list[bytes], block: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of all windows: number of the text, first start, bytes from there to the core, windows, and digest of the core.

    Windows are taken ``block`` starts at a time, which bounds the memory for long texts; a piece may end there.
    """
    joined = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    stops = np.cumsum(sizes)
    for base in range(0, len(joined) - WINDOW + 1, block):
        yield _cut_block(joined, base, min(base + block + WINDOW - 1, len(joined)), stops - sizes, stops)


def _cut_block(joined: bytes, base: int, stop: int, offsets: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    least = _least_grams(np.frombuffer(joined, np.uint8, stop - base, base)) + base
    start = np.arange(base, base + len(least))
    of = np.searchsorted(stops, start, side="right")
    inside = start + WINDOW <= stops[of]
    start, of, least = start[inside], of[inside], least[inside]
    core = least - (least - start) // PIECE * PIECE
    new = np.flatnonzero(np.concatenate([[True], (core[1:] != core[:-1]) | (least[1:] != least[:-1]) | (of[1:] != of[:-1])])[: len(start)])
    windows = np.diff(np.append(new, len(start)))
    core, of, start = core[new], of[new], start[new]
    view = memoryview(joined)
    digests = np.fromiter((xxhash.xxh3_64_intdigest(view[c : c + CORE]) for c in core.tolist()), np.uint64, len(core))
    return of, start - offsets[of], core - start, windows, digests.view(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for of, first, shift, windows, core in cut_windows([x.as_py() for x in batch.column("text")]):
            yield pa.RecordBatch.from_arrays([pa.array(rows[of]), pa.array(first), pa.array(shift.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(core)],
                                             ["row", "first", "shift", "windows", "core"])


def repeated_windows(strings: list[bytes], windows: list[int]) -> list[int]:
    """For each string the set of its first windows, as bits, that occur again in the same or another string.

    Windows have ``SHORT`` bytes; a string has ``windows`` of them.
    """
    # More than two equal strings tell no more than two.
    places: dict[bytes, int] = {}
    kept = [s for s in strings if places.setdefault(s, 0) < 2 and not places.update({s: places[s] + 1})]
    counts = dict(zip(strings, windows))
    text = np.frombuffer(b"".join(kept), np.uint8)
    sizes = np.array([len(s) for s in kept])
    starts = np.cumsum(sizes) - sizes
    offset = np.arange(len(text)) - np.repeat(starts, sizes)
    is_window = offset < np.repeat([counts[s] for s in kept], sizes)
    order = suffix_array(text, SHORT)
    group = np.cumsum(common_prefixes(text, order, SHORT) < SHORT) - 1
    again = np.bincount(group, weights=is_window[order], minlength=1)[group] > 1
    hits = order[again & is_window[order]]
    bits = np.zeros(len(kept), np.uint64)
    np.bitwise_or.at(bits, np.repeat(np.arange(len(kept)), sizes)[hits], np.uint64(1) << offset[hits].astype(np.uint64))
    found = dict(zip(kept, bits.view(np.int64).tolist()))
    return [found[s] for s in strings]


def _sort_pieces(batches: Iterator[pa.RecordBatch], sorted_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Repeated windows of pieces that come in the order of their cores."""
    held: list[tuple] = []
    size = 0

    def marks() -> pa.RecordBatch:
        row, first, windows, _, strings = zip(*held)
        return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(first, pa.int64()), pa.array(repeated_windows(strings, windows), pa.int64())], ["row", "first", "again"])

    for batch in batches:
        for piece in zip(*(batch.column(c).to_pylist() for c in ("row", "first", "windows", "core", "string"))):
            if size >= sorted_bytes and piece[3] != held[-1][3]:
                yield marks()
                held, size = [], 0
            held.append(piece)
            size += len(piece[4])
    if held:
        yield marks()


def _count_windows(pieces: DataFrame) -> DataFrame:
    """Repeated windows of pieces whose cores are in very many places: equal pieces once, their windows one by one."""
    same = ["string", "shift", "windows"]
    different = materialize(pieces.groupBy(*same).agg(F.count("*").alias("copies")), "different-pieces")
    single = different.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))).withColumn("window", F.unhex(F.md5(F.expr(f"substring(string, at + 1, {SHORT})"))))
    again = single.groupBy("window").agg(F.sum("copies").alias("_n")).where("_n > 1").select("window")
    found = materialize(single.join(again, "window", "left_semi").groupBy(*same).agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("again")), "repeated-windows")
    return pieces.join(found, same).select("row", "first", "again")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, has_copy, marks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "has_copy", "marks"))):
            removed, spans, kept = 0, 0, text
            if has_copy and len(text) >= WINDOW:
                removed, spans, kept = len(text), 1, b""
            elif marks:
                first = np.array([m["first"] for m in marks])[:, None]
                bits = np.array([m["again"] for m in marks]).view(np.uint64)[:, None] >> np.arange(PIECE, dtype=np.uint64) & np.uint64(1)
                starts = (first + np.arange(PIECE))[bits == 1]
                starts.sort()
                apart = np.flatnonzero(np.diff(starts) > WINDOW)
                begins, ends = starts[np.append(0, apart + 1)], starts[np.append(apart, -1)] + WINDOW
                removed, spans = int((ends - begins).sum()), len(begins)
                kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)]))
            rows.append((doc_id, len(text), removed, spans, kept))
        columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, crowded: int = 500) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row: its text as UTF-8 without the bytes of repeated windows.

    All places of a repeated window are removed, judged on the whole input; windows never span two texts.
    Null texts are empty. Repeated rows are texts of their own, so those of a window's length or more are removed whole.
    ``kept`` may end within a character. Cores in more than ``crowded`` places are counted rather than sorted, with equal results.
    """
    small_batches(documents.sparkSession)
    texts = materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
                        .withColumn("digest", F.unhex(F.md5("text"))), "texts")
    pieces = materialize(texts.select("row", "text").mapInArrow(_pieces, "row long, first long, shift int, windows int, core long"), "window-pieces")
    # Written, so that the join below can split a core that very many texts share.
    places = materialize(pieces.groupBy("core").agg(F.count("*").alias("places")).where("places > 1"), "shared-cores", drop_shuffles=True)
    # Of equal texts all windows repeat, so one of them is enough to compare with others.
    groups = materialize(texts.groupBy("digest").agg(F.min("row").alias("_first"), F.count("*").alias("_n")).where("_n > 1"), "equal-texts")
    copies = materialize(texts.select("row", "digest").join(groups, "digest").select("row", (F.col("row") != F.col("_first")).alias("is_copy")), "copies")
    shared = materialize(pieces.join(places, "core").join(copies.where("is_copy"), "row", "left_anti").groupBy("row").agg(F.collect_list(F.struct("first", "shift", "windows", "core", "places")).alias("pieces")), "shared-pieces", drop_shuffles=True)
    # Only texts with shared pieces are shuffled again below.
    texts = materialize(texts.drop("digest").join(shared, "row", "left").join(copies.select("row", F.lit(True).alias("has_copy")), "row", "left"), "texts-with-pieces", drop_shuffles=True)
    settled, open_texts = texts.where("pieces is null"), texts.where("pieces is not null")
    string = F.expr(f"""substring(text, int(first + 1), shift) || unhex(lpad(hex(core), 16, '0'))
                        || substring(text, int(first + shift + {CORE + 1}), windows + {PIECE - 2} - shift)""")

    def strings(in_crowds: Column) -> DataFrame:
        return (open_texts.select("row", "text", F.explode(F.filter("pieces", lambda p: (p["places"] > crowded) == in_crowds)).alias("_piece"))
                .select("row", "text", "_piece.*").select("row", "first", "shift", "windows", "core", string.alias("string")))

    sorted_marks = (strings(F.lit(False)).drop("shift").repartition("core").sortWithinPartitions("core")
                    .mapInArrow(_sort_pieces, "row long, first long, again long"))
    marks = (sorted_marks.unionByName(_count_windows(materialize(strings(F.lit(True)), "crowded-pieces"))).where("again != 0")
             .groupBy("row").agg(F.collect_list(F.struct("first", "again")).alias("marks")))
    marked = open_texts.join(marks, "row", "left").select("doc_id", "text", "has_copy", "marks")
    unmarked = settled.select("doc_id", "text", "has_copy", F.lit(None).cast("array<struct<first:bigint,again:bigint>>").alias("marks"))
    return marked.unionByName(unmarked).mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each stored document repeats, and the SHA-256 of what is left."""
    return remove_repeats(read_documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
