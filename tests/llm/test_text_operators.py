"""Text operators against brute-force versions on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, fuse_filter, language, mixing, near_dedup, packing, pii, quality, token_store, top_vectors, url_filters
from ledgerlens.llm.word_tokens import ID_TYPE, WordTokenizer

COLUMNS = "doc_id long, text string, lang string, source string, size long, keys string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abcdeghilnorstu", k=rnd.randint(2, 8))) for _ in range(400)]
    made = [" ".join(rnd.choices(words, k=rnd.randint(5, 90))) for _ in range(40)]
    near = [" ".join(["changed", *text.split()[1:]]) for text in made[:8]]
    return [*made, *near, made[0], made[1].replace(" ", " \n ", 1), None, "", " ", "word", "a\n\n b  c ", "y" * 9000, "it's, \xa0 odd\x1c!"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "without an id", None, None, None, None)], COLUMNS).repartition(3)


def test_word_tokens_equal_whole_encodings(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), max_words=50, row_words=7)
        whole = [np.array(tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids, ID_TYPE).tobytes() for t in texts]
        assert tokenizer.ids(texts) == whole == tokenizer.ids(texts)


def test_word_tokens_of_random_marks_and_spaces():
    rnd = random.Random(8)
    parts = ["a", "The", "don't", "x's", "é", "ß1", "12", "'s", "'", "_", "-", "...", "$$$", ",***", "!?", '"', " ", " ", " ", "\n", "\t", "\xa0", "\u3000", "\u0301", "木", "<|endoftext|>", "\r"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 12))) for _ in range(4000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), max_words=300)
        whole = [np.array(tokenizer.tokenizer.encode(t, add_special_tokens=False).ids, ID_TYPE).tobytes() for t in texts]
        assert [ids for at in range(0, len(texts), 100) for ids in tokenizer.ids(texts[at : at + 100])] == whole


def test_packed_pieces_and_store_hold_every_id(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(documents, path, longest=16).toPandas()
    assert set(pieces["length"]) <= {1, 2, 4, 8, 16} and pieces["sequence_id"].is_unique
    joined = {k: b"".join(map(bytes, g.sort_values("start")["ids"])) for k, g in pieces.groupby("doc_id", dropna=False)}
    token_store.write_store(documents, f"{scratch}/store", path, block_bytes=500)
    stored = token_store.read_store(spark, f"{scratch}/store").toPandas().sort_values("start")
    assert stored["doc_id"].isna().iloc[0] and stored["doc_id"].iloc[1:].is_monotonic_increasing
    assert list(stored["start"]) == [0, *stored["n_tokens"].cumsum()[:-1]]
    for doc_id, ids in zip(stored["doc_id"].iloc[1:], stored["ids"].iloc[1:]):
        assert joined[doc_id] == bytes(ids)


def test_exact_and_near_duplicates_match_brute_force(documents, texts):
    groups: dict[str, list[int]] = {}
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        groups.setdefault("".join(" " if c in " \t\n\v\f\r" else c for c in " ".join(_runs(text or ""))), []).append(i)
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    exact = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(documents).collect()}
    for ids in groups.values():
        assert [(exact[i]["keep_id"], exact[i]["group_size"], exact[i]["kept"]) for i in ids] == [(ids[0], len(ids), i == ids[0]) for i in ids]
    root = {i: i for i in sets}
    for _ in sets:  # as often as a chain can be long
        for i in sets:
            for j in range(i):
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    near = {r["doc_id"]: r for r in near_dedup.near_duplicates(documents).collect()}
    assert {i: near[i]["component_id"] for i in sets} == root and near[None]["kept"] and exact[None]["kept"]
    assert all(near[i]["n_shingles"] == len(sets[i]) for i in sets)


def test_near_duplicates_with_few_equal_symbols(spark):
    # Six of eight shingles are shared, but only five of 24 symbols.
    rows = [(1, "w4218 b c d e f g h i j k"), (2, "w8480 b c d e f g h i j k")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {1}


def _runs(text: str) -> list[str]:
    """The text split where white space runs stand."""
    out, last = [""], False
    for c in text:
        space = c in " \t\n\v\f\r"
        if not space:
            out[-1] += c
        elif not last:
            out.append("")
        last = space
    return out


def test_empty_table(documents):
    none = documents.where("false")
    assert exact_dedup.duplicate_groups(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none, (1.0, 2.0)).count() == pii.find_personal_data(none).count() == 0


def test_mix_follows_weights_within_limits(documents):
    rows = mixing.mix_sources(documents, (3.0, 1.0, 2.0)).toPandas()
    sources = rows.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"), longest=("size", "max"))
    assert sources["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (sources["target"] <= 2 * sources["size"] + 1e-6).all() and set(rows["copies"]) <= {0, 1, 2}
    assert ((sources["taken"] - sources["target"]).abs() <= sources["longest"] / 2 + 1e-6).all()


def test_fuse_filter_keeps_all_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000, np.uint64)
    for n in (0, 1, 2, 3, 500, 10_000):
        content = fuse_filter.build(keys[:n])
        assert fuse_filter.contains(content, keys[:n]).all()
        assert fuse_filter.contains(content, keys[10_000:]).mean() < 0.01


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/x", "block")], "host string, path string, verdict string")
    urls = {"http://A.net/en/1": "a.net/en/", "http://a.net/de": "net/", "http://net": None, "http://c.b.org/xy?q": "b.org/x", "http://bb.org/x": None, "no url": None, None: None, "x://b.org/y": None}
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in url_filters.judge_urls(pages, rules).collect()}
    assert found == {u: (rule, "block" if rule in ("net/", "b.org/x") else "allow") for u, rule in urls.items()}


def test_url_rules_match_brute_force(spark):
    rnd = random.Random(6)
    hosts, paths = ["a.b.net", "b.net", "net", "b.org", "xb.org", "org", "c.b.org"], ["/", "/en/", "/en/x", "/de", ""]
    rules = {(rnd.choice(hosts), rnd.choice(paths[:4])): rnd.choice(["block", "allow"]) for _ in range(12)}
    urls = [f"http://{rnd.choice(['', 'www.', 'w.'])}{rnd.choice(hosts)}{rnd.choice(paths)}{rnd.choice(['', 'x', '?q=/en/'])}" for _ in range(300)] + [None, "", "net/"]
    want = []
    for url in urls:
        rest = url.split("://", 1)[1].split("?")[0] if "://" in (url or "") else ""
        host, path = rest.split("/")[0], rest[len(rest.split("/")[0]) :]
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want.append((host, path, *(max(fits)[2:] if fits else (None, "allow"))))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    given = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    for largest in (url_filters.MAX_FILTER_BYTES, 0):  # by filters, and by a join as for very long lists
        found = url_filters.judge_urls(pages, given, max_filter_bytes=largest).orderBy("page_id").collect()
        assert [tuple(r)[2:] for r in found] == want
    assert url_filters.judge_urls(pages.where("false"), given).count() == 0


def test_sequences_are_stored_by_length(spark, documents, scratch):
    pieces = packing.pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), longest=16)
    packing.write_sequences(pieces, f"{scratch}/sequences")
    stored = packing.read_sequences(spark, f"{scratch}/sequences")
    assert stored.columns == pieces.columns and stored.exceptAll(pieces).isEmpty() and stored.count() == pieces.count()
    assert {r["length"] for r in packing.read_sequences(spark, f"{scratch}/sequences", 8).collect()} == {8}
    found = packing.packed_pieces(documents).toPandas()
    assert (found.groupby("doc_id", dropna=False)["length"].sum() == found.groupby("doc_id", dropna=False)["doc_tokens"].first()).all()
    assert packing.packed_pieces(documents.where("false")).count() == 0


def test_parts_of_a_snapshot_suit_the_batch(spark):
    groups = spark.createDataFrame([("ab", 1, 1, 1)], "text_sha256 string, n_bytes int, keep_id long, group_size long")
    assert exact_dedup.publish(groups, 10 * exact_dedup.KEYS_PER_FILTER).parts == 11


def test_top_products_match_brute_force(spark):
    rnd = np.random.default_rng(4)
    vectors = rnd.integers(-9, 9, (300, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = sorted(map(tuple, top_vectors.top_products(df, df.where("vec_id % 50 = 0")).collect()))
    want = []
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert found == want


def test_personal_data_in_disguise():
    # Made-up addresses and numbers.
    text = "é mail jo (at) example dot com or jo@example.com, call +1 five five five one two three four five, ip １０.0.0.1, at home dot"
    base, found = pii.find_spans(text)
    assert [text[a:b] for _, a, b in base] == ["jo@example.com"]
    assert {(k, text[a:b]) for k, a, b in found} == {("email", "jo (at) example dot com"), ("email", "jo@example.com"),
                                                     ("phone", "+1 five five five one two three four five"), ("ip", "１０.0.0.1")}
    assert pii.find_spans(None) == pii.find_spans("") == ([], [])


@pytest.mark.parametrize("address", ["john @ example.com", "john @example.com", "john@ example.com"])
def test_address_with_blanks_around_its_sign(address):
    # Made-up addresses, in a text without any other disguise.
    text = f"Schreib {address}, bitte"
    base, found = pii.find_spans(text)
    assert base == [] and [(k, text[a:b]) for k, a, b in found] == [("email", address)]


@pytest.mark.parametrize("kind, number", [
    ("phone", "+1 five five five 867 5309"), ("phone", "+one 555 (eight six seven) 53-zero-nine"), ("card", "four 111 1111 1111 1111"),
    ("card", "4111 one one 11 1111 111 one"), ("card", "four one one one 1111 1111 1111"), ("ip", "one nine two.168.zero.1")])
def test_numbers_of_digits_and_words(kind, number):
    # Made-up numbers.
    for text in (f"Call {number}, or one of two", f"no. {number}"):
        assert [(k, text[a:b]) for k, a, b in pii.find_spans(text)[1]] == [(kind, number)]
    if kind == "card":
        text = f"card {number} one of two"
        assert [(k, text[a:b]) for k, a, b in pii.find_spans(text)[1]] == [(kind, number)]


def test_spelled_digits_in_prose():
    for text in ("one of 12 or two, three 4 five", "In 2019 one two three went", "ſix ſix ſix ſix", "fıve fıve fıve fıve 5", "chapter one ..... 5"):
        assert pii.find_spans(text) == ([], [])


def test_unseen_languages_are_rejected_at_any_length(spark):
    words = {
        "en": "the house and garden are old but people who live there like to walk in woods every morning with their dogs when weather is good for them after long winter nights",
        "de": "das Haus und der Garten sind alt aber die Leute wohnen gern dort weil sie jeden Morgen mit ihren Hunden durch den Wald gehen wenn das Wetter nach langen Nächten gut ist",
    }
    rnd = random.Random(5)
    varied = lambda lang, n: " ".join(rnd.choices(words[lang].split(), k=n))
    rows = [(varied(lang, n), lang) for lang in words for n in [*[1] * 30, *range(2, 80)]]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    known = [varied(lang, n) for lang in words for n in (1, 1, 2, 3, 5, 10, 30, 60, 200)]
    assert not any(rejected for _, _, rejected in model.predict(known))
    unseen = ["Дом и сад уже старые, но люди охотно живут там и каждое утро гуляют с собаками по лесу, когда стоит хорошая погода",
              "Το σπίτι και ο κήπος είναι παλιά, αλλά οι άνθρωποι ζουν εκεί με χαρά και περπατούν κάθε πρωί στο δάσος με τα σκυλιά τους",
              "Talo ja puutarha ovat vanhoja, mutta ihmiset asuvat siellä mielellään ja kävelevät joka aamu metsässä koiriensa kanssa"]
    assert all(rejected for _, _, rejected in model.predict([text * n for text in unseen for n in (1, 5)]))


def test_languages_of_copies_are_learned(spark):
    texts = ["der Hund schläft", "le chien dort", "el perro duerme", "il cane dorme"]
    copies = spark.range(8000).select(F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 4 + 1).cast("int")).alias("text"), (F.col("id") % 4).cast("string").alias("lang"))
    assert set(language.fit_languages(copies, sample=40).languages) == {"0", "1", "2", "3"}


def test_models_learn_and_take_odd_texts(spark):
    rows = [("the house and the garden " * n, "en") for n in range(1, 30)] + [("das Haus und der Garten " * n, "de") for n in range(1, 30)] + [(None, "en"), ("x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string").withColumn("lang2", F.lit(1)))
    assert [x[0] for x in model.predict(["the garden", "der Garten", "12 !", "", None])] == ["en", "de", "und", "und", "und"]
    assert model.predict(["привет мир и все люди на земле"])[0][2]
    values = np.array([quality.statistics(t) for t in ["good words in a row here " * 3, "# # # | | | BAD BAD BAD BAD"] * 30])
    trees = quality.fit_trees(values, np.array([1, 0] * 30))
    assert (trees.scores(values)[::2] > 0.9).all() and (trees.scores(values)[1::2] < 0.1).all()
    assert 0 <= trees.scores(np.array([quality.statistics(None)]))[0] <= 1
    assert quality.fit_trees(np.zeros((0, 1)), np.zeros(0)).scores(np.zeros((2, 1))).tolist() == [0.5, 0.5]
