"""Texts of a million characters without a blank, and signs that are no letters. All contents are made up for the test."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from ledgerlens.llm import language, pii

RUNS = {"digits": "7" * 1_000_000, "letters": "".join(random.Random(1).choices("ABCdef0123+/", k=1_000_000)), "dots": "." * 1_000_000, "numbers": "1." * 500_000}


@pytest.mark.parametrize("name", RUNS)
def test_long_runs_take_seconds_and_hide_nothing(name):
    text = f"{RUNS[name]} jo (at) example dot com, x@y.example"
    start = time.perf_counter()
    _, found = pii.find_spans(text)
    assert time.perf_counter() - start < 60
    assert [text[a:b] for kind, a, b in found if kind == "email"] == ["jo (at) example dot com", "x@y.example"]


def test_blocks_do_not_change_ngrams():
    text = "Eine  halbe ½ Stunde, 12 Σας! " * 40 + "...  "
    whole = language.ngram_counts(text)
    assert whole.sum() > 0 and all(np.array_equal(language.ngram_counts(text, block), whole) for block in (1, 7, 100))


def test_numeric_signs_are_no_letters():
    assert not any(map(language.has_letter, [None, "", "12 ½ ② ²", "_-"])) and language.has_letter("½ é")
