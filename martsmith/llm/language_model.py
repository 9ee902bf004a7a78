"""Score documents with a stupid-backoff language model of the rest of the corpus.

The model is nothing but n-gram counts.  A word gets the relative frequency of
the longest n-gram that ends with it and occurs outside the document; each step
to a shorter n-gram costs a constant factor.

Rows are blocks of documents, not single n-grams: a block lists each of its
n-grams once with its count, so a frequent n-gram weighs no more than a rare
one in the exchange.  The lists are cut by hash into parts of the count tables,
each part adds up its n-grams, and the totals are joined back to the blocks
that asked for them, where they are summed per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.runtime import stored

BLOCK_WORDS = 1 << 20
#: N-grams that one task adds up, about.
PART_GRAMS = 1 << 22
#: An n-gram's hash is so many bits wider than their number asks for: one in a million shares its hash with another.
SPARE_BITS = 20
#: A word's hash has 52 bits, enough for billions of different words; the rest is zero and takes no room.
WORD = np.uint64((1 << 64) - (1 << 12))
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def squeeze(values: np.ndarray) -> bytes:
    """Ascending 64-bit integers as compressed steps, like bytes side by side."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zlib.compress(steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes(), 1)


def expand(data: bytes, kind: str = "<u8", sums: bool = True) -> np.ndarray:
    """The integers that :func:`squeeze` or :func:`_bytes_apart` compressed."""
    kind = np.dtype(kind)
    found = np.frombuffer(zlib.decompress(data), np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind)[:, 0]
    return np.cumsum(found, dtype=kind) if sums else found


def _bytes_apart(values: np.ndarray) -> bytes:
    """Small integers, compressed like bytes side by side."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _pack(docs: DataFrame) -> DataFrame:
    """Blocks of documents: their ids and lengths, the hashes of their distinct words with counts, and all words as ranks.

    The most frequent word has rank 0, so most ranks are small and compress well.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 33
        ids: list = []
        texts: list[list[bytes]] = []

        def row() -> pd.DataFrame:
            lengths = [len(t) for t in texts]
            hashes = np.fromiter((xxhash.xxh64_intdigest(w) for t in texts for w in t), np.uint64, sum(lengths))
            words, places, counts = np.unique(hashes & WORD, return_inverse=True, return_counts=True)
            ranks = np.argsort(np.argsort(-counts, kind="stable"))[places]
            data = [block, ids, lengths, squeeze(words), _bytes_apart(counts.astype("<i4")), _bytes_apart(ranks.astype("<i4"))]
            return pd.DataFrame([data], columns=["block", "doc_ids", "lengths", "words", "counts", "ranks"])

        size = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids.append(None if name is pd.NA else int(name))
                texts.append((text or "").encode("utf-8", "replace").lower().split())
                size += len(texts[-1])
                if size >= BLOCK_WORDS:
                    yield row()
                    ids, texts, size, block = [], [], 0, block + 1
        if ids:
            yield row()

    return docs.mapInPandas(pack, "block bigint, doc_ids array<bigint>, lengths array<bigint>, words binary, counts binary, ranks binary")


def _unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's lengths, its distinct words, and each word's place among them."""
    by_rank = np.argsort(-expand(row.counts, "<i4", sums=False), kind="stable")
    return np.asarray(row.lengths, np.int64), expand(row.words), by_rank[expand(row.ranks, "<i4", sums=False)]


def _grams(words: np.ndarray, places: np.ndarray, order: int, bits: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the distinct n-grams of a block, sorted, and the n-gram that starts at each word.

    An n-gram that runs into the next document belongs to none and is skipped by the caller.
    Of the hashes of several words, the upper ``bits`` count.
    """
    lower = np.uint64((1 << (64 - bits)) - 1)
    found = words[places]
    yield words, places
    for length in range(2, order + 1):
        found = (found[:-1] * MIX[0] ^ words[places[length - 1 :]]) * MIX[1]
        yield np.unique(found & ~lower, return_inverse=True)


def _inside(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For n-grams of ``size`` words: whether the one starting at each word ends in its document, and its document."""
    docs = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.cumsum(lengths)[docs]
    starts = np.arange(len(docs))
    return (starts + size <= ends)[: max(0, len(docs) - size + 1)], docs[: max(0, len(docs) - size + 1)]


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the sorted n-grams begins, and the end."""
    part = (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def backoff_scores(
    lengths: np.ndarray, words: np.ndarray, places: np.ndarray, totals: list[np.ndarray], corpus: int, backoff: float, bits: int = 64
) -> np.ndarray:
    """Per document of a block, the sum of its words' log scores.

    ``totals`` has the corpus counts of the block's distinct n-grams by length,
    ``corpus`` the number of words in all documents.
    """
    left = corpus - lengths  # words of all other documents
    docs = np.repeat(np.arange(len(lengths)), lengths)
    # A word that no other document has counts as half an occurrence.
    scores, context = np.zeros(len(places)), None
    for size, (total, (_, at)) in enumerate(zip(totals, _grams(words, places, len(totals), bits), strict=True), 1):
        inside, own = _inside(lengths, size)
        _, pair, count = np.unique((own * (len(total) + 1) + at)[inside], return_inverse=True, return_counts=True)
        others = np.zeros(len(at))
        others[inside] = total[at[inside]] - count[pair]
        if size == 1:
            scores = np.log(np.maximum(others, 0.5) / np.maximum(left[docs], 1))
        else:
            seen = others > 0
            longer = np.log(others[seen]) - np.log(context[: len(at)][seen])
            scores[size - 1 :][inside] += np.log(backoff)
            scores[size - 1 :][seen] = longer
        context = others
    return np.bincount(docs, scores, len(lengths))


def score_documents(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_score`` and ``score_per_word``.

    ``log_score`` is the natural logarithm of the product of the word scores
    under n-grams of up to ``order`` words, counted over all documents but the
    scored one.  Words are split at ASCII white space, ASCII letters lower-cased.
    Copies of a document count as other documents, so they score high.

    A text without words, or NULL, scores 0 and has no score per word.  Repeated
    rows are kept, other columns are not read, an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    blocks = stored(_pack(rows), "blocks")
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
    corpus = blocks.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = max(1, -(-corpus // PART_GRAMS))
    bits = min(64, (corpus * order).bit_length() + SPARE_BITS)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths, words, places = _unpack(row)
                for length, (grams, at) in enumerate(_grams(words, places, order, bits), 1):
                    counts = np.bincount(at[_inside(lengths, length)[0]], minlength=len(grams)).astype("<i4")
                    cut = _part(grams, parts)
                    some = np.flatnonzero(np.diff(cut))
                    yield pd.DataFrame(
                        {
                            "length": length,
                            "part": some,
                            "block": row.block,
                            "grams": [squeeze(grams[cut[p] : cut[p + 1]]) for p in some],
                            "counts": [_bytes_apart(counts[cut[p] : cut[p + 1]]) for p in some],
                        }
                    )

    def add(own: pd.DataFrame) -> pd.DataFrame:
        grams = [expand(g) for g in own["grams"]]
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.concatenate([expand(c, "<i4", sums=False) for c in own["counts"]])
        totals = np.bincount(at, counts).astype("<i8")[at]
        ends = np.cumsum([len(g) for g in grams])[:-1]
        return own[["block", "length", "part"]].assign(totals=[_bytes_apart(t) for t in np.split(totals, ends)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths, words, places = _unpack(row)
                answers: list[list[np.ndarray]] = [[] for _ in range(order)]
                for a in row.answers:
                    answers[a["length"] - 1].append(expand(a["totals"], "<i8", sums=False))
                totals = [np.concatenate(a) if a else np.zeros(0, np.int64) for a in answers]
                sums = backoff_scores(lengths, words, places, totals, corpus, backoff, bits) if len(places) else np.zeros(len(lengths))
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "n_words": lengths, "log_score": sums})

    asked = blocks.mapInPandas(ask, "length int, part bigint, block bigint, grams binary, counts binary")
    totals = asked.groupBy("length", "part").applyInPandas(add, "block bigint, length int, part bigint, totals binary")
    # As many n-grams as the block holds, so the lists are bounded by the block's size.
    answers = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "part", "totals"))).alias("answers"))
    joined = blocks.join(answers, "block", "left").withColumn("answers", F.coalesce("answers", F.array()))
    scored = joined.mapInPandas(score, "doc_id bigint, n_words bigint, log_score double")
    return scored.withColumn("score_per_word", F.try_divide("log_score", "n_words"))
