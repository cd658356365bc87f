"""Personal data in texts, also where it is written in disguise.

Plain addresses and numbers are found first. Then the text is rewritten step by step:
look-alike letters and digits become ASCII, spelled digits become digits, and ``(at)`` or
``dot`` become signs. Every rewritten character remembers which source characters it stands
for, so what is found in the rewritten text is reported where it stands in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_documents, small_batches

KINDS = ("email", "ip", "card", "phone")
#: Addresses are found from their sign on, to both sides: long runs of letters without one take no time.
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match never starts within a run of digits, since it would have started with the run.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: A text without this sign holds none of the kind.
SIGN = {"ip": ".", "phone": "+"}

#: Cyrillic and Greek letters, and the ASCII letters that they look like.
LOOKALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХІЈЅοαΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsABEKMHOPCTXIJSoaABEZHIKMNOPTYX"))
#: Full-width forms stand in the order of ASCII.
TO_ASCII = str.maketrans(LOOKALIKES | {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)})
DISGUISED_LETTER = re.compile("[Ͱ-ӿ！-～]")
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?ai:" + "|".join(DIGIT_WORDS) + ")"
#: Spelled digits in a row. Fewer than four are prose, unless they belong to a number.
SPELLED = re.compile(rf"\b{_DIGIT}(?:[\x20-]{_DIGIT})*\b")
#: Digits, some of them spelled, with the signs that numbers have between them.
MIXED = re.compile(rf"\+?(?:[0-9]|\b{_DIGIT}\b)(?:[\x20().-]*(?:[0-9]|\b{_DIGIT}\b)){{3,}}")
_AT, _DOT = r"(?:\x20?[\[({]\x20?at\x20?[\])}]\x20?|\x20at\x20|\x20?@\x20?)", r"(?:\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?|\x20dot\x20|\.)"
#: The sign of an address, perhaps as a word or in brackets, and the host after it.
SPOKEN_SIGN = re.compile(f"(?i){_AT}")
SPOKEN_HOST = re.compile(rf"(?i)[a-z0-9-]+((?:{_DOT}[a-z0-9-]+)+)")
SPOKEN_HINT = re.compile(r"(?i)[\[({\x20](?:at|dot|\.)[\])}\x20]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    """The checks that a match must pass beyond its pattern."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _name_start(text: str, sign: int, after: int) -> int:
    """Where the name that ends at ``sign`` starts, not before ``after``."""
    while sign > after and text[sign - 1] in NAME:
        sign -= 1
    return sign


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, sign = 0, text.find("@")
    while sign >= 0:
        start = _name_start(text, sign, end)
        host = HOST.match(text, sign) if start < sign else None
        if host:
            end = host.end()
            yield start, end
        sign = text.find("@", max(sign + 1, end))


def _spoken_addresses(text: str) -> Iterator[tuple[re.Match[str], re.Match[str]]]:
    """Sign and host of each address, also of those without a disguise."""
    end, sign = 0, SPOKEN_SIGN.search(text)
    while sign:
        host = SPOKEN_HOST.match(text, sign.end()) if _name_start(text, sign.start(), end) < sign.start() else None
        if host:
            end = host.end()
            yield sign, host
        sign = SPOKEN_SIGN.search(text, max(sign.start() + 1, end))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Undisguised spans as (kind, start, end), by kind and start."""
    return [("email", *span) for span in _emails(text)] + [
        (kind, *m.span()) for kind in PATTERNS if SIGN.get(kind, "") in text for m in PATTERNS[kind].finditer(text) if _holds(kind, m[0])]


def _digits(run: re.Match[str]) -> str:
    return "".join(DIGIT_WORDS[word] for word in re.split("[ -]", run[0].lower()))


def _spelled_runs(text: str) -> list[re.Match[str]]:
    """Runs of spelled digits that are no prose: long ones, and those that complete a number."""
    runs = list(SPELLED.finditer(text))
    kept = [run for run in runs if len(_digits(run)) > 3]
    for mixed in MIXED.finditer(text) if runs else ():
        words = [word.span() for word in re.finditer(_DIGIT, mixed[0])]
        # Up to three words at either end may be prose beside the number.
        parts = [(mixed.start() + start, mixed.start() + end) for start in (0, *(w[1] for w in words[:3])) for end in (len(mixed[0]), *(w[0] for w in words[:-4:-1])) if start < end]
        counts = [len(plain_spans(SPELLED.sub(_digits, text[start:end]))) for start, end in parts] if words else [0]
        if max(counts):
            kept += SPELLED.finditer(text, *parts[counts.index(max(counts))])
    return kept


def reveal(text: str) -> tuple[str, np.ndarray] | None:
    """The rewritten text and the source start of each of its characters, with the source's length at the end; None if nothing is disguised."""
    plain = text.translate(TO_ASCII) if not text.isascii() and DISGUISED_LETTER.search(text) else text
    edits = [(*run.span(), _digits(run)) for run in _spelled_runs(plain)]
    if SPOKEN_HINT.search(plain) or " @" in plain or "@ " in plain:
        for sign, host in _spoken_addresses(plain):
            # A bare word "at" needs a "dot" or bracket beside it, or it is prose.
            if sign[0].lower() in ("@", " at ") and not re.search(r"(?i)dot|[\[({]", host[1]):
                continue
            edits.append((*sign.span(), "@"))
            edits += [(host.start(1) + d.start(), host.start(1) + d.end(), ".") for d in re.finditer("(?i)" + _DOT, host[1])]
    if plain == text and not edits:
        return None
    out, starts, at = [], [], 0
    for start, end, new in sorted(edits, key=lambda e: (e[0], -e[1])):
        if start < at:
            continue
        out += [plain[at:start], new]
        starts += [np.arange(at, start), np.linspace(start, end, len(new), endpoint=False).astype(int)]
        at = end
    return "".join([*out, plain[at:]]), np.concatenate([*starts, np.arange(at, len(text) + 1)])


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and these with the disguised ones that overlap none of their kind."""
    base = plain_spans(text) if text else []
    shown = reveal(text) if text else None
    if shown is None:
        return base, base
    more = []
    known = {kind: [(s, e) for k, s, e in base if k == kind] for kind in KINDS}
    for kind, start, end in plain_spans(shown[0]):
        start, end = int(shown[1][start]), int(shown[1][end])
        before = bisect_left(known[kind], (end,))  # spans of a kind are in order, so the last that starts earlier reaches furthest
        if not before or known[kind][before - 1][1] <= start:
            more.append((kind, start, end))
    return base, sorted(base + more, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, plain and all spans (``base``, ``found``: arrays of kind, start, end) of every text.

    Positions count code points, the end exclusive. Null and empty texts have no spans.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [find_spans(text) for text in batch.column("text").to_pylist()]
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side], span) for side in (zip(*both) if both else ((), ()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "base", "found"])

    small_batches(documents.sparkSession)
    kind = "array<struct<kind:string,start:long,end:long>>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, base {kind}, found {kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all stored documents."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_personal_data(read_documents(spark, folder))
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))
