"""Subwords against the tokenizers library and a plain list of merges."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martsmith.llm.queries import document_subwords
from martsmith.llm.subwords import PAIR, Subwords, decode_ids, encode_documents, merged

PIECES = ["a", "b", "K", ".", ",", ",,", "\u0338", "in", "the", " ", "  ", "\n", "\t", "é", "é", "İ", "ß", "Σ", "'s", "'", "'LL", "9", "²", "_", "日本", "😀", "\x00", "\x1c", "\x85", "\xa0", " ", "ﬁ", "<|endoftext|>", "<|startoftext|>", "<|"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_merges(symbols, ranks, made):
    while True:
        pairs = [(ranks[a << PAIR | b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a << PAIR | b in ranks]
        if not pairs:
            return symbols
        rank, i = min(pairs)
        symbols = [*symbols[:i], made[rank], *symbols[i + 2 :]]


def test_merges_come_by_rank_and_from_the_left():
    rng = random.Random(1)
    for _ in range(300):
        pairs = list({(rng.randrange(9), rng.randrange(9)) for _ in range(20)})
        ranks, made = {a << PAIR | b: i for i, (a, b) in enumerate(pairs)}, [3 + i % 6 for i in range(len(pairs))]
        symbols = [rng.randrange(4) for _ in range(rng.randrange(40))]
        assert merged(symbols, ranks, made) == plain_merges(symbols, ranks, made)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(name):
    own, library, rng = Subwords(Path(vocabulary(name)).read_text(encoding="utf-8")), Tokenizer.from_file(vocabulary(name)), random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(3000)] + ["".join(rng.choices("abcdefghij", k=50_000))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_vocabularies_of_other_kinds_are_refused():
    with pytest.raises(ValueError, match="byte pairs"):
        Subwords('{"model": {"type": "WordPiece"}}')


def test_documents_round_trip(spark, tmp_path):
    texts = [None, "", " ", "Hello  World's <|endoftext|>", "Hello  World's <|endoftext|>", "long text " * 20_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    want = {}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want[i] = (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in document_subwords(spark, str(tmp_path)).collect()} == want


def test_rows_of_every_kind_are_decoded(spark):
    texts = [None, "", "é 😀\n", "a b", "a b", "x" * 100_000]
    docs = spark.createDataFrame([(None if i == 3 else 2**60 + i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    definition = vocabulary("byte_bpe_50k.json")
    encoded = encode_documents(docs, definition)
    found = encoded.select("doc_id", "decoded", decode_ids(F.col("ids"), definition).alias("again")).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert all(r.again == r.decoded for r in found)
    assert encode_documents(docs.limit(0), definition).count() == 0
