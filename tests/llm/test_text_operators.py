"""Secrets, benchmark passages, languages and toxicity against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martsmith.llm.decontamination import drop_contaminated, find_contamination
from martsmith.llm.language import learn_profiles, predict_language
from martsmith.llm.secret_scan import highest_entropy, scan_secrets
from martsmith.llm.toxicity import score_toxicity, train_toxicity

# All credentials below are made up for these tests.
SECRETS = [
    "password = 'abcdefghijkl' and token=short token: password: abcdefghijklmnop",
    "é😀 AKIA" + "A1" * 7 + " AKIAAKIA12 " + "0123456789abcdef" * 2 + " API_KEY:qwertyuiop12",
    "Secret=x" * 700 + "=abcdefghijklmnop",
    "key 9fK2mX7qLp4RtZ8vWc3NbY6h and /usr/local/share/doc1/Readme and 123e4567-e89b-12d3-a456-426614174000",
    "secret  \"=  abcdefghijkl\npasswd=abcdefghijk",
    "",
    None,
]


def plain_spans(text):
    text, found = text or "", []
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate((("assign", assign, 1, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
    return [(kind, start, end, text[start:end]) for start, _, end, kind in sorted(found)]


def test_secrets_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(SECRETS)] + [(0, SECRETS[0], "x")], "doc_id long, text string, secrets string")
    rows = scan_secrets(docs).collect()
    assert len(rows) == len(SECRETS) + 1
    for r in rows:
        named = [(s.kind, s.start, s.end, s.value) for s in r.secrets if not s.kind.startswith("random")]
        assert named == plain_spans(SECRETS[r.doc_id])
    random = {s.value for r in rows for s in r.secrets if s.kind == "random_base64"}
    assert "9fK2mX7qLp4RtZ8vWc3NbY6h" in random
    assert not any("usr" in v or "e89b" in v for v in random)
    assert scan_secrets(docs.limit(0)).collect() == []


def test_random_tokens_of_one_letter_case(spark):
    # Made-up tokens.
    lower, upper = "x7k2m9qpz4w8rtb3n6vhy5cjd1gf0slaeu7o2ikx", "KZ4XQ2MWN7RBT3VHY6JDGP5LSCFA2EOU"
    texts = {
        f"key {lower}, next": ("random_lower", lower),
        f"seed:{upper}": ("random_upper", upper),
        f"sha256-{lower} md5_{lower}": None,
        f"sha256-{upper}": None,
        f"{upper}EXAMPLE": None,
        "customerorderhistory2025 AAAAAAAAAAZZZZZZZZZZ12": None,
        "internationalizationandlocalization": None,
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.secrets] for r in scan_secrets(docs).collect()}
    assert found == {i: [want] if want else [] for i, want in enumerate(texts.values())}


def test_entropy_is_that_of_the_best_window(spark):
    values = ["aaaaaaaabbbbcccc", "abcdabcdabcdaaaaaaaa", "aaaaaaaa", "abcdabcd"]

    def plain(value):
        windows = [Counter(value[i : i + 8]).values() for i in range(len(value) - 7)]
        return max(-sum(c / 8 * np.log2(c / 8) for c in w) for w in windows)

    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", highest_entropy(F.col("v"), "abcd", 8).alias("bits")).collect()
    for r in rows:
        assert r.bits == pytest.approx(plain(r.v), abs=1e-9)


def test_very_long_random_runs_are_scanned_whole(spark):
    # A made-up file of random characters in the middle of a text.
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    run = "".join(letters[np.random.default_rng(1).integers(0, 62, 1_000_000)])
    docs = spark.createDataFrame([(1, f"see {run} above")], "doc_id long, text string")
    (span,) = scan_secrets(docs).first().secrets
    assert (span.kind, span.start, span.end, span.value) == ("random_base64", 4, 1_000_004, run)


def plain_contamination(docs, items):
    def words(text):
        small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(small))

    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for a in range(len(w) - size + 1) if w else ():
            windows.setdefault(tuple(w[a : a + size]), set()).add(item)
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for a in range(len(w) - size + 1):
                if tuple(w[a : a + size]) in windows:
                    hit.update(range(a, a + size))
                    found |= windows[tuple(w[a : a + size])]
        yield doc, len(w), len(hit), tuple(sorted(i for i in found if i is not None))


def test_contamination_matches_plain_python(spark):
    letters = "a b c d e f g h i j k l m n o p".split()
    rng = np.random.default_rng(3)
    drawn = [" ".join(rng.choice(["x", "y", "Z"], 60)) for _ in range(12)]
    docs = [
        (1, "x " + " ".join(letters) + " a b c"), (2, "c d"), (3, None), (4, ""), (None, "A B, c d e"), (5, "a " * 18), (5, "a " * 18),
        (6, " ".join(letters[3:14]) + " z " + " ".join(letters[2:13])), (7, " ".join(letters[:9])), *[(10 + i, t) for i, t in enumerate(drawn[:8])],
    ]
    items = [(1, " ".join(letters)), (2, "c d"), (None, "d e f"), (3, None), (4, "!!"), (7, "a " * 11), (8, " ".join(letters)), *[(20 + i, t) for i, t in enumerate(drawn[6:])]]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash"))
    for chosen in (items, items[:1], []):
        bench = spark.createDataFrame(chosen, "item_id long, text string")
        found = find_contamination(table, bench).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == Counter(plain_contamination(docs, chosen))
        clean = drop_contaminated(table, bench)
        assert clean.columns == table.columns
        assert clean.count() == sum(not hit for _, _, hit, _ in plain_contamination(docs, chosen))
    assert find_contamination(table.limit(0), bench).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = learn_profiles(docs.where("doc_id % 4 <> 2"))
    held = docs.where("doc_id % 4 = 2").select("lang", predict_language(F.col("text"), profiles).alias("found"))
    assert held.where(F.col("lang") == F.col("found.language")).count() > 0.97 * held.count()


def test_language_of_odd_texts(spark):
    texts = spark.createDataFrame([(None, "a"), ("", "a"), ("12 !", "b"), ("der und die das", "de"), ("the and of to", "en"), ("the and", None)], "text string, lang string")
    profiles = learn_profiles(texts)
    found = {r.text: r.found for r in texts.select("text", predict_language(F.col("text"), profiles).alias("found")).collect()}
    assert all(found[t].language == "und" and found[t].score == 0 for t in (None, "", "12 !"))
    assert found["der und die das"].language == "de" and found["the and of to"].language == "en"
    nothing = learn_profiles(texts.limit(0))
    assert {r.found.language for r in texts.select(predict_language(F.col("text"), nothing).alias("found")).collect()} == {"und"}


def test_languages_made_of_copies_are_learned(spark):
    texts = {"en": "the cat and the dog", "de": "der Hund und die Katze", "fr": "le chat et le chien", "es": "el perro y el gato"}
    docs = spark.createDataFrame([(t, name) for name, t in texts.items() for _ in range(20)], "text string, lang string")
    profiles = learn_profiles(docs, documents=5)
    found = docs.distinct().select("lang", predict_language(F.col("text"), profiles).alias("found")).collect()
    assert {r.lang: r.found.language for r in found} == {name: name for name in texts}


def test_toxicity_of_held_out_documents(spark):
    # Made-up insults in made-up prose.
    rng = np.random.default_rng(5)
    words = ["stone", "river", "cloud", "table", "window", "garden", "You", "paper"]
    rows = []
    for i in range(600):
        toxic = int(rng.random() < 0.3)
        text = list(rng.choice(words, 40))
        if toxic:
            text[rng.integers(40)] = rng.choice(["idiot", "1diot", "grublfink", "grublfank"])
        rows.append((i, " ".join(text), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.where("doc_id < 450"))
    held = table.where("doc_id >= 450").unionByName(spark.createDataFrame([(None, None, 0), (900, "", 0), (900, "", 0)], table.schema))
    scores = score_toxicity(held, model).collect()
    assert len(scores) == 153 and all(0 <= r.score <= 1 for r in scores)
    truth = {i: t for i, _, t in rows}
    right = [(r.score >= 0.5) == bool(truth.get(r.doc_id, 0)) for r in scores]
    assert np.mean(right) > 0.95


def test_toxicity_without_two_labels(spark):
    table = spark.createDataFrame([(1, "a", 1), (2, None, 0), (3, "b", None)], "doc_id long, text string, toxic int")
    assert [r.score for r in score_toxicity(table, train_toxicity(table)).collect()] == [1.0] * 3
    assert [r.score for r in score_toxicity(table, train_toxicity(table.limit(0))).collect()] == [0.0] * 3
