"""Near duplicates, tokens, languages, quality and pseudonyms against plain versions and odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, minhash, queries
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.language import BUCKET_BITS, LanguageModel, identify, train_language_model
from ledgerlens.llm.minhash import near_duplicates
from ledgerlens.llm.pseudonyms import pseudonymize
from ledgerlens.llm.quality import quality_score, train_quality_model

ODD = [None, "", " \t\n", "word", "Word", "one two", "ONE\vtwo", "é ü " * 50, "x" * 5000, "a b c d e f"]


def plain_components(texts: dict[int, str | None], words: int, threshold: Fraction) -> dict[int, int]:
    """Smallest linked id of each document, by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    parent = {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small * threshold.denominator < large * threshold.numerator or not small:
                continue
            shared = len(sets[a] & sets[b])
            if shared * threshold.denominator >= len(sets[a] | sets[b]) * threshold.numerator:
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: top(i) for i in ids}


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rng = random.Random(3)
    base = texts[min(texts)].split()[:120]
    for i in range(60):  # a family of near copies, some linked only through others
        edited = list(base)
        for _ in range(rng.randrange(1, 7)):
            edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
        texts[100_000 + i] = " ".join(edited)
    texts.update({200_000 + i: text for i, text in enumerate(ODD)})
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component string")
    for words, threshold in ((3, Fraction(85, 100)), (5, Fraction(4, 5))):
        got = near_duplicates(df, words=words, threshold=threshold).collect()
        assert {r.id: r.component for r in got} == plain_components(texts, words, threshold)
        assert all(r.kept == (r.id == r.component) for r in got)


def test_large_groups_lose_no_link_between_slices(spark, monkeypatch):
    monkeypatch.setattr(minhash, "GROUP_ROWS", 8)
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(150)], {}
    for i in range(150):  # near copies at growing distances: some reach the first one only through others
        edited = list(base)
        for place in rng.sample(range(len(edited)), rng.randrange(1, 9)):
            edited[place] = f"edit{rng.randrange(40)}"
        texts[i] = " ".join(edited)
    want = plain_components(texts, 3, Fraction(85, 100))
    assert 1 < len(set(want.values())) < 140
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.id: r.component for r in near_duplicates(docs, words=3, threshold=Fraction(85, 100)).collect()} == want


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "same text here"), (4, "same text here"), (4, "same text here"), (2, "SAME text  here"), (9, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or -1, r.n_shingles, r.component or -1, r.kept) for r in got) == [
        (-1, 1, -1, True), (2, 1, 2, True), (4, 1, 2, False), (4, 1, 2, False), (9, 0, 9, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tokens_equal_the_library(spark, data_root):
    path = queries.tokenizer_path()
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = [t for t in ODD if t is not None] + [
        "It's <|endoftext|>they'LL <|startoftext|>", "ΟΔΟΣ ΣΑΣ İstanbul", "a\x1cb\x85c᠎d", "漢字かな 😀👨‍👩‍👧 ½ Ⅷ", "ab" * 700 + "!" * 900]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(1, 0xD7FF)])) for _ in range(40)) for _ in range(200)]
    texts += [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "i int, text string")
    got = {r.i: r for r in df.select("i", bpe.encode(F.col("text"), path).alias("ids"))
           .withColumn("back", bpe.decode(F.col("ids"), path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].ids == ids, text[:60]
        assert got[i].back == library.decode(ids, skip_special_tokens=False)
    assert got[-1].ids == [] and got[-1].back == ""
    assert df.where("false").select(bpe.encode(F.col("text"), path)).count() == 0


def test_a_text_with_more_new_runs_than_are_kept(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_RUNS", 3)
    path = queries.tokenizer_path()
    ours, library = bpe.WordTokenizer.from_file(path), Tokenizer.from_file(path)
    for text in ("one two three four five", "one six seven eight nine ten", "ten one"):
        assert ours.encode_column(pa.array([text])).to_pylist() == [library.encode(text, add_special_tokens=False).ids]


def test_a_word_is_learned_once_whatever_stands_beside_it():
    ours = bpe.WordTokenizer.from_file(queries.tokenizer_path())
    ours.encode_column(pa.array(["one, one. (one)", None, "one!\n12 21 one"]).fill_null(""))
    assert set(ours.runs) == {"one", ",", ".", "(", ")", "!", "1", "2"}


def test_runs_are_cut_only_between_words():
    path = queries.tokenizer_path()
    ours, library = bpe.WordTokenizer.from_file(path), Tokenizer.from_file(path)
    rng = random.Random(8)
    parts = [*"aaStrel''<>|_-.,019 \n\x1c\xa0é×İª½Σ\u0301漢", "'re", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "<|end"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(3000)]
    want = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert ours.encode_column(pa.array(texts)).to_pylist() == want
    assert ours.encode_column(pa.array(texts, pa.large_string())[5:]).to_pylist() == want[5:]


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_languages(spark, folder).collect()
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(rows) == len(truth) and len(held) > 100
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows) and np.mean([r.rejected for r in rows]) < 0.01


def test_languages_of_odd_texts(spark):
    import pandas as pd

    sample = pd.DataFrame({"text": ["the cat and the dog", "der hund und die katze", None] * 30, "label": ["en", "de", "en"] * 30})
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, "123 !!", "und der hund"])], "i int, text string")
    got = [r.g for r in df.select("i", identify(F.col("text"), train_language_model(sample)).alias("g")).orderBy("i").collect()]
    assert [g.lang == "und" for g in got] == [True, True, True, *[False] * 7, True, False]
    assert all(g.rejected and g.score == 0 for g in got if g.lang == "und") and got[-1].lang == "de"
    untrained = train_language_model(sample[:0])
    assert {r.g.lang for r in df.select(identify(F.col("text"), untrained).alias("g")).collect()} == {"und"}


def test_scoring_languages_holds_little_beside_the_texts():
    texts = pa.array(["the quick brown fox jumps over the lazy dog " * 25] * 2000)
    model = LanguageModel(["de", "en"], np.zeros((1 << BUCKET_BITS, 2)), np.zeros(2))
    tracemalloc.start()
    try:
        model.logits(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * texts.nbytes


def test_late_parts_of_long_texts_are_learned(spark):
    import pandas as pd

    late = {"en": "the cat and the dog ", "de": "der hund und die katze "}
    sample = pd.DataFrame([("0 " * 10_000 + words * 6_000, lang) for lang, words in late.items()] * 30, columns=["text", "label"])
    df = spark.createDataFrame([("en", "the dog and the cat"), ("de", "die katze und der hund")], "lang string, text string")
    got = df.select("lang", identify(F.col("text"), train_language_model(sample)).alias("g")).collect()
    assert all(r.g.lang == r.lang and r.g.score > 0.9 for r in got)


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_quality(spark, folder).collect()
    good = [r.score for r in rows if r.held_out and truth.get(r.doc_id) == 1]
    bad = [r.score for r in rows if r.held_out and truth.get(r.doc_id) == 0]
    assert good and bad and np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_quality_of_odd_texts(spark):
    import pandas as pd

    sample = pd.DataFrame({"text": ["plain words in a row", None, "###!!! $$$ ***"] * 20, "length": [20.0, None, 14.0] * 20, "label": [1, 1, 0] * 20})
    df = spark.createDataFrame([(t, None) for t in ODD], "text string, n_chars long")
    for model in (train_quality_model(sample, {1: 40, 0: 20}), train_quality_model(sample[:0], {})):
        scores = [r[0] for r in df.select(quality_score(F.col("text"), F.col("n_chars"), model)).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


# Personal data made up for the test: reserved domains, test card numbers, invented ids.
PRIVATE = "Mail zed.q@example.org, card 4111 1111 1111 1111, +1 (017) 555-0123, 192.0.2.7, 29.02.2000, 123-45-6789."


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    texts = [PRIVATE, "again: 4111-1111-1111-1111 and 192.0.2.7", "4111111111111112 1999-02-29 1.2.3.4.5 v2.0", None, "", "1" * 4000]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, pieces string")
    out = {r.id: r for r in pseudonymize(df, "secret", found="found").collect()}
    assert [s.kind for s in out[0].found] == ["email", "card", "phone", "ip", "date", "national_id"]
    for span in out[0].found:
        value = PRIVATE[span.start - 1:span.start - 1 + span.length]
        assert value not in out[0].text and span.pseudonym in out[0].text
        if span.kind in ("card", "phone", "date", "national_id"):
            assert re.sub(r"\d", "9", value) == re.sub(r"\d", "9", span.pseudonym)
    digits = [int(c) for c in out[0].found[1].pseudonym if c.isdigit()][::-1]
    assert sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    assert out[1].found[0].pseudonym.replace("-", "") == out[0].found[1].pseudonym.replace(" ", "")
    assert out[1].found[1].pseudonym == out[0].found[3].pseudonym
    assert all(out[i].text == texts[i] and not out[i].found and out[i].pieces == "kept" for i in range(2, 6))
    assert pseudonymize(df, "other").first().text != out[0].text


# Test card numbers, reserved addresses and invented phone numbers, beside other numbers made up for the test.
NEIGHBOURS = [
    ("4111 1111 1111 1111 123", {"4111 1111 1111 1111": "card"}),
    ("4111111111111111 12/27", {"4111111111111111": "card"}),
    ("qty 2 4111111111111111", {"4111111111111111": "card"}),
    ("2024 4111-1111-1111-1111 3782 822463 10005 7", {"4111-1111-1111-1111": "card", "3782 822463 10005": "card"}),
    ("4111111111111111 192.0.2.7", {"4111111111111111": "card", "192.0.2.7": "ip"}),
    ("4111111111111111 5555 5555 5555 4444", {"4111111111111111": "card", "5555 5555 5555 4444": "card"}),
    ("2024 555-123-4567", {"555-123-4567": "phone"}),
    ("2025 555-123-4567, 2026 555-123-4567", {"555-123-4567": "phone"}),
    ("41111111 11111111 or 41 11-11 11 1111 1111", {"41111111 11111111": "card", "41 11-11 11 1111 1111": "card"}),
    ("6212 3456 7890 0000 003 88", {"6212 3456 7890 0000 003": "card"}),
    ("4111 1111 1111 1112 123 2010 2011 2012 2013 2014 2015", {}),
]


def test_numbers_beside_personal_data_stay_outside(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(NEIGHBOURS)], "id int, text string")
    out = {r.id: r for r in pseudonymize(df, "secret", found="found").collect()}
    for i, (text, expected) in enumerate(NEIGHBOURS):
        assert {text[s.start - 1:s.start - 1 + s.length]: s.kind for s in out[i].found} == expected, text
        left, new = text, out[i].text
        for span in out[i].found:
            value = text[span.start - 1:span.start - 1 + span.length]
            assert value not in new
            left = left.replace(value, "#")
            new = new.replace(span.pseudonym, "#")
        assert new == left


def test_digit_permutation_is_one_to_one(spark):
    from ledgerlens.llm.pseudonyms import permute_digits

    for length in (2, 3):
        df = spark.range(10 ** length).select(F.lpad(F.col("id").cast("string"), length, "0").alias("d"))
        got = [r[0] for r in df.select(permute_digits(F.col("d"), "k", "t")).collect()]
        assert len(set(got)) == 10 ** length and all(len(g) == length for g in got)


def test_dates_of_one_format_stay_apart(spark):
    from datetime import date, timedelta

    # Every day of a 28-year cycle in three formats; month first only where the day cannot be a month.
    days = [date(1985, 1, 1) + timedelta(days=i) for i in range(0, 10227)]
    texts = [f"{d:%Y-%m-%d}" for d in days] + [f"{d:%d/%m/%Y}" for d in days] + [f"{d:%m/%d/%Y}" for d in days if d.day > 12]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(8)
    out = [r.text for r in pseudonymize(df, "secret").collect()]
    assert len(set(out)) == len(out) == len(set(texts)) and set(out) == set(texts)
