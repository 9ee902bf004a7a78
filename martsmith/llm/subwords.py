"""Split text into the subwords of a byte-pair vocabulary, and join them again.

A word starts as single symbols.  The rank of every adjacent pair is a leaf of a
segment tree, whose root is always the lowest rank, the leftmost among equals.
That pair is merged, which changes three leaves and the nodes above them, until no
pair is left that the vocabulary merges.  A word of ``n`` symbols takes ``n log n``
steps, however long it is.

The definition file of the tokenizers library says how text is normalized and cut
into words; the library does these two steps and none of the merging.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Documents that a task encodes before it hands them on.
ROWS = 256
#: Stretches of text that a worker remembers the ids of.
REMEMBERED = 400_000
#: Latin letters up to a blank or stop, or else everything up to a blank.
STRETCH = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ʯ]+(?![^ \n.,])|[^ \n]+")


#: A pair of symbols is one number, the left one in the upper bits.
PAIR = 32


def merged(symbols: list[int], ranks: dict[int, int], made: list[int]) -> list[int]:
    """``symbols`` after all merges, the lowest rank first and the leftmost of equal ones.

    ``ranks`` has the rank of every pair that merges, ``made`` the symbol that each rank makes.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    size, none = 1 << (count - 1).bit_length(), len(made) * count
    # A leaf is the pair's rank and place in one number.
    lowest = [none] * (2 * size)
    for i in range(count - 1):
        rank = ranks.get(symbols[i] << PAIR | symbols[i + 1])
        if rank is not None:
            lowest[size + i] = rank * count + i
    for node in range(size - 1, 0, -1):
        left, right = lowest[2 * node], lowest[2 * node + 1]
        lowest[node] = left if left < right else right

    symbols, after, before = symbols + [-1], list(range(1, count + 1)), list(range(-1, count))
    while lowest[1] != none:
        rank, at = divmod(lowest[1], count)
        gone, left = after[at], before[at]
        symbols[at], symbols[gone] = made[rank], -1
        after[at] = right = after[gone]
        before[right] = at
        # Three pairs change: the merged one, the next, which starts here now, and the one before.
        lowest[size + gone] = lowest[size + at] = none
        if right < count:
            rank = ranks.get(symbols[at] << PAIR | symbols[right])
            if rank is not None:
                lowest[size + at] = rank * count + at
        if left >= 0:
            rank = ranks.get(symbols[left] << PAIR | symbols[at])
            lowest[size + left] = none if rank is None else rank * count + left
        else:
            left = at
        first, middle, last = size + left >> 1, size + at >> 1, size + gone >> 1
        while last:
            for node in (last,) if first == last else (first, middle, last):
                one, two = lowest[2 * node], lowest[2 * node + 1]
                lowest[node] = one if one < two else two
            first, middle, last = first >> 1, middle >> 1, last >> 1
    return [s for s in symbols if s >= 0]


class Subwords:
    """A byte-pair vocabulary read from a definition file of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, added = spec["model"], spec.get("added_tokens") or []
        other = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(k) for k in other):
            raise ValueError("this vocabulary does not merge byte pairs alone")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("special tokens must match as they are written")
        library = Tokenizer.from_str(definition)
        self._normalizer, self._words, self._decoder = library.normalizer, library.pre_tokenizer, library.decoder
        self._end = model.get("end_of_word_suffix") or ""
        self._ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._ranks = {self._ids[a] << PAIR | self._ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._made = [self._ids[a + b] for a, b in pairs]
        self._special = {t["content"]: t["id"] for t in added}
        self._tokens = {i: t for t, i in (self._ids | self._special).items()}
        found = "|".join(re.escape(t) for t in sorted(self._special, key=len, reverse=True))
        self._special_tokens = re.compile(f"({found})")
        # If words hold neither blanks nor both letters and stops, a text can be cut there first.
        words = self._words.pre_tokenize_str(" a b. c,,d .! ") if self._words else []
        self._apart = [w for w, _ in words] == ["a", "b", ".", "c", ",,", "d", ".!"]
        letters = self._normalizer.normalize_str(ascii_letters) if self._normalizer else ascii_letters
        whole = len(letters) == len(ascii_letters) and self._apart and len(self._words.pre_tokenize_str(letters)) == 1
        # What each plain letter is normalized to, if a run of them is one word.
        self._letters = str.maketrans(ascii_letters, letters) if whole else None
        self._remembered = lru_cache(REMEMBERED)(self._ids_of)

    def _ids_of(self, text: str) -> bytes:
        """Ids of a text without special tokens, four bytes each."""
        if self._letters and text.isascii() and text.isalpha():
            words = [text.translate(self._letters)]
        else:
            text = self._normalizer.normalize_str(text) if self._normalizer else text
            words = [w for w, _ in self._words.pre_tokenize_str(text)] if self._words else [text]
        ids = array("i")
        for word in filter(None, words):
            symbols = [self._ids.get(s) for s in (*word[:-1], word[-1] + self._end)]
            if None in symbols:
                symbols = [s for s in symbols if s is not None]
            ids.extend(merged(symbols, self._ranks, self._made))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text; special tokens written in it count as such."""
        found = []
        for i, part in enumerate(self._special_tokens.split(text) if self._special else [text]):
            if i % 2:
                found.append(array("i", [self._special[part]]).tobytes())
            elif self._apart:
                found += map(self._remembered, STRETCH.findall(part))
            else:
                found.append(self._ids_of(part))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; unknown ids are left out."""
        tokens = [self._tokens[i] for i in ids.tolist() if i in self._tokens]
        return self._decoder.decode(tokens) if self._decoder else " ".join(tokens)


@lru_cache(1)
def _subwords(definition: str) -> Subwords:
    """One vocabulary per Python worker, which keeps its words between tasks."""
    return Subwords(definition)


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its token ``ids``, and the ``decoded`` text that they stand for.

    ``vocabulary`` is a definition file of the tokenizers library, read on the
    driver.  Ids equal those of the library without special tokens around the text.
    A NULL text is an empty one and has no ids.  Texts of any length are encoded
    whole, words of any length too.  Repeated rows and NULL ids are kept, other columns
    are not read, an empty table gives no rows.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _subwords(definition)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                names, texts = (column.slice(first, ROWS) for column in batch.columns)
                ids = [own.encode(t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                decoded = pa.array([own.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.ListArray.from_arrays(ends, np.concatenate(ids)), decoded], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The text of an array of token ids under a definition file, special tokens included.  NULL is an empty text."""
    definition = Path(vocabulary).read_text(encoding="utf-8")

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        own = _subwords(definition)
        return pd.Series([own.decode(i) if i is not None else "" for i in column], dtype=object)

    return decode(ids)
