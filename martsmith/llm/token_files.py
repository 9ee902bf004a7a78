"""Token ids in compressed files that can be searched without unpacking.

Documents are tokenized in order of their ids and cut into shards.  A shard is
one row in a file of its own and holds its token ids as a wavelet matrix: one
plane of bits per binary digit, highest first, each reordered so that tokens
with a 0 come before those with a 1.  With counts of ones per block this gives
the token at any place, the number of times a token occurs before a place, and
all its occurrences, at a few steps per plane.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK = 512
#: Tokens after which a shard is closed; a document is never cut.
SHARD_TOKENS = 1 << 22
SCHEMA = (
    "part int, piece int, before bigint, size bigint, planes array<binary>, ones array<binary>, doc_ids array<bigint>, starts array<bigint>"
)


class WaveletMatrix:
    """A sequence of integers as bit planes with rank and select."""

    def __init__(self, size: int, planes: list[bytes], ones: list[bytes]):
        self.size, self.planes = size, [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, "<i8") for o in ones]  # ones before each block, and in all

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        for digit in reversed(range(bits)):
            bit = (values >> digit) & 1 == 1
            plane = np.packbits(np.append(bit, np.zeros(-len(bit) % BLOCK, bool)))
            counts = np.bitwise_count(plane.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64)
            planes.append(plane.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype("<i8").tobytes())
            ordered, zeros = np.empty_like(values), len(values) - int(counts.sum())
            np.compress(~bit, values, out=ordered[:zeros])
            np.compress(bit, values, out=ordered[zeros:])
            values = ordered
        return cls(len(values), planes, ones)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        found = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, ones) in enumerate(zip(reversed(self.planes), reversed(self.ones), strict=True)):
            bit = np.unpackbits(plane, count=self.size).view(bool)
            zeros, before = self.size - ones[-1], np.empty_like(found)
            before[~bit] = found[:zeros]
            before[bit] = found[zeros:] | found.dtype.type(1 << digit)
            found = before
        return found

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        block = place // BLOCK
        inside = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])[: place % BLOCK]
        return int(self.ones[level][block]) + int(inside.sum())

    def _select(self, level: int, bit: int, order: np.ndarray) -> np.ndarray:
        """Places of the ones or zeros with the given numbers in a plane."""
        before = self.ones[level] if bit else np.arange(len(self.ones[level])) * BLOCK - self.ones[level]
        block = np.searchsorted(before, order, side="right") - 1
        inside = np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[block], axis=1) == bit
        return block * BLOCK + (np.cumsum(inside, axis=1) > (order - before[block])[:, None]).argmax(axis=1)

    def __getitem__(self, place: int) -> int:
        """The value at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = plane[place // 8] >> (7 - place % 8) & 1, self._rank(level, place)
            place = self.size - int(self.ones[level][-1]) + ones if bit else place - ones
            value = value << 1 | int(bit)
        return value

    def _span(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        if not 0 <= value < 1 << len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            low, high = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - int(self.ones[level][-1])
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before place ``end``."""
        start, end = self._span(value, self.size if end is None else end)
        return end - start

    def occurrences(self, value: int) -> np.ndarray:
        """All places of ``value``, in order."""
        places = np.arange(*self._span(value, self.size))
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            places = self._select(level, bit, places - (self.size - int(self.ones[level][-1])) * bit)
        return places


class Encoder:
    """Token ids of texts, with frequent words looked up.

    A byte-level tokenizer without normalizer never joins letters with what is no
    letter after them, nor anything with white space after it, so words with the
    space before them are encoded one by one and remembered.  Other tokenizers
    get whole texts.
    """

    #: White space of one byte.  Python counts \x1c to \x1f too, tokenizers do not.
    SPACES = " \t\n\r\v\f"
    SPACE, LETTER, MARK = 1, 2, 4
    #: The last bytes of wider white space, as numbers.
    WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in range(0x80, 0x3001) if chr(c).isspace()]
    REMEMBERED, LONGEST = 600_000, 64
    #: Characters of texts whose words are looked up together, about.
    TOGETHER = 1 << 22

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.bits = max(1, int(self.tokenizer.get_vocab_size() - 1).bit_length())
        self.kind = np.dtype(np.uint16 if self.bits <= 16 else np.uint32)
        spec = json.loads(definition)
        before, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
        plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
        trimmed = any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or any(map(str.isspace, t["content"])) or t["content"][:1].isalpha() for t in added)
        self.by_word = plain and not spec.get("normalizer") and not trimmed
        if self.by_word:  # such a tokenizer writes one character per byte, except in added tokens
            written = self.tokenizer.get_vocab(with_added_tokens=False) | {t["content"].encode(): t["id"] for t in added}
            self.n_bytes = np.zeros(max(written.values(), default=0) + 1, np.int64)
            self.n_bytes[list(written.values())] = list(map(len, written))
        contents = sorted((t["content"].encode() for t in added if t["content"]), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, contents))) if contents else None
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[:128] = [self.SPACE if chr(c) in self.SPACES else self.LETTER if chr(c).isalpha() else self.MARK for c in range(128)]
        self.known: dict[str, bytes] = {}
        self.former: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind.char, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word.

        Words with white space before them are encoded together, which takes a
        fraction of the time, and told apart by the bytes that tokens stand for.
        """
        joined = [w for w in words if w[0] in self.SPACES and not w[-1].isspace()]
        if len(joined) < 2:
            return self._encode(words)
        apart = [w for w in words if w[0] not in self.SPACES or w[-1].isspace()]
        ids = self._encode(["".join(joined)])[0]
        token_ends = np.cumsum(self.n_bytes[np.frombuffer(ids, self.kind)])
        word_ends = np.cumsum([len(w.encode()) for w in joined])
        last = np.searchsorted(token_ends, word_ends)
        if last[-1] != len(token_ends) - 1 or (token_ends[last] != word_ends).any():
            return self._encode(words)  # the vocabulary lacks some bytes
        cuts = [0, *((last + 1) * self.kind.itemsize).tolist()]
        found = dict(zip(joined, (ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))
        found.update(zip(apart, self._encode(apart), strict=True))
        return [found[w] for w in words]

    def _word_starts(self, data: bytes) -> np.ndarray:
        """Whether a word starts at each byte: white space after anything else, or what is no letter after one from A to Z."""
        codes = np.frombuffer(data, np.uint8)
        kinds = self.kinds[codes]
        space, letter, starts = kinds == self.SPACE, kinds == self.LETTER, np.zeros(len(codes), bool)
        starts[1:] = (space[1:] & ~space[:-1]) | (letter[:-1] & (kinds[1:] == self.MARK))
        wide = np.flatnonzero(space[1:] & (codes[:-1] >= 0x80)) + 1
        two = codes[wide - 1] | codes[wide - 2].astype(np.int64) << 8
        starts[wide] = ~np.isin(two, self.WIDE_SPACES) & ~np.isin(two | codes[wide - 3].astype(np.int64) << 16, self.WIDE_SPACES)
        for token in self.added.finditer(data) if self.added else ():
            starts[token.start() + 1 : token.end()] = False
        return starts

    def ids(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text, without special tokens."""
        if not self.by_word:
            yield from (np.frombuffer(self._encode([t])[0], self.kind) for t in texts)
            return
        together, size = [], 0
        for text in texts:
            together.append(text.encode())
            size += len(text)
            if size >= self.TOGETHER:
                yield from self._ids(together)
                together, size = [], 0
        yield from self._ids(together)

    def _ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data, ends = b"".join(texts), np.cumsum([0, *map(len, texts)])
        if not data:
            yield from (np.empty(0, self.kind) for _ in texts)
            return
        starts = np.append(self._word_starts(data), True)
        starts[ends] = True
        cuts = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        places, different = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in different if w not in self.known]
        if len(self.known) + len(new) > self.REMEMBERED:  # only words used again stay
            self.former, self.known, new = self.known, {}, different
        self.known.update((w, self.former[w]) for w in new if w in self.former)
        unknown = [w for w in new if w not in self.known]
        self.known.update(zip(unknown, self._encode_words(unknown), strict=True))
        found = [self.known[w] for w in different]
        for word in new:
            if len(word) > self.LONGEST:
                del self.known[word]
        # The ids of all words in a row, and of each text from its first word on.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        firsts, lengths = np.cumsum(sizes) - sizes, sizes[places]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.frombuffer(b"".join(found), self.kind)[np.repeat(firsts[places] - before[:-1], lengths) + np.arange(before[-1])]
        bounds = before[np.searchsorted(cuts, ends)].tolist()
        yield from (ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False))


_encoders: dict[str, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder per Python worker, which keeps its words between tasks."""
    if definition not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and threads that wait would use it up
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS
) -> None:
    """Tokenize whole texts in ascending order of ``doc_id`` and write them to the new folder ``path``.

    ``tokenizer`` is a definition file of the tokenizers library, read on the
    driver.  Every document ends with ``end_id``.  A NULL text is an empty one, a NULL id
    comes first, and repeated rows are all written.  Texts of any length are encoded whole, each into one shard.  Other columns are not
    written; an empty table gives an empty folder.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, piece = _encoder(definition), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        end = np.array([end_id], encoder.kind)

        def shard() -> pd.DataFrame:
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)).reshape(-1, 2).sum(axis=1)
            matrix = WaveletMatrix.build(np.concatenate(ids), encoder.bits)
            row = [part, piece, before, matrix.size, [p.tobytes() for p in matrix.planes], [o.tobytes() for o in matrix.ones], names, (np.cumsum(sizes) - sizes).tolist()]
            return pd.DataFrame([row], columns=["part", "piece", "before", "size", "planes", "ones", "doc_ids", "starts"])

        before = size = 0  # ids in this partition's former shards, and in this one
        for batch in batches:
            for name, own in zip(batch["doc_id"].astype("Int64"), encoder.ids(t or "" for t in batch["text"]), strict=True):
                ids += [own, end]
                names.append(None if name is pd.NA else int(name))
                size += len(ids[-2]) + 1
                if size >= shard_tokens:
                    yield shard()
                    ids, names, before, size, piece = [], [], before + size, 0, piece + 1
        if names:
            yield shard()

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInPandas(encode, SCHEMA)
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """All shards with ``first``, the number of ids in all shards before."""
    shards = spark.read.schema(SCHEMA).parquet(path)
    # One short row per partition that wrote the files.
    parts = shards.groupBy("part").agg(F.sum("size").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("ids_before"))
    return shards.join(F.broadcast(parts), "part").withColumn("first", F.col("ids_before") + F.col("before"))


def _matrix(row) -> WaveletMatrix:
    return WaveletMatrix(row.size, list(row.planes), list(row.ones))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files.

    ``start`` is the number of ids in all documents before it, ``n_tokens`` the
    number of its ids with the end id, and ``ids`` these ids as little-endian
    unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = _matrix(row).values().astype("<u4")
                starts = np.append(np.asarray(row.starts, np.int64), row.size)
                for k in range(0, len(starts) - 1, 1000):
                    own = starts[k : k + 1001]
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(row.doc_ids[k : k + 1000], "Int64"),
                            "start": own[:-1] + row.first,
                            "n_tokens": np.diff(own),
                            "ids": [ids[a:b].tobytes() for a, b in zip(own[:-1], own[1:], strict=True)],
                        }
                    )

    return _shards(spark, path).mapInPandas(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """One row per token: ``token`` and ``count``, how often it occurs in a folder of token files.

    Each shard answers from its planes; nothing is decoded.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                matrix = _matrix(row)
                yield pd.DataFrame({"token": wanted, "count": [matrix.count(t) for t in wanted]})

    wanted = sorted(set(tokens))
    found = spark.read.schema(SCHEMA).parquet(path).select("size", "planes", "ones").mapInPandas(count, "token int, count bigint")
    asked = spark.createDataFrame([(t, 0) for t in wanted], "token int, count bigint")
    return found.unionByName(asked).groupBy("token").agg(F.sum("count").alias("count"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token``: ``doc_id``, and ``place``, the number of the document's ids before it."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                places, starts = _matrix(row).occurrences(token), np.asarray(row.starts, np.int64)
                docs = np.searchsorted(starts, places, side="right") - 1
                names = pd.array(row.doc_ids, "Int64")
                yield pd.DataFrame({"doc_id": names[docs], "place": places - starts[docs]})

    shards = spark.read.schema(SCHEMA).parquet(path).select("size", "planes", "ones", "doc_ids", "starts")
    return shards.mapInPandas(find, "doc_id bigint, place bigint")


def tokens_at(spark: SparkSession, path: str, places: Sequence[int]) -> DataFrame:
    """The ``token`` at each of some ``places``, counted over all ids of a folder; places outside are left out."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own = wanted[np.searchsorted(wanted, row.first) : np.searchsorted(wanted, row.first + row.size)]
                matrix = _matrix(row)
                yield pd.DataFrame({"place": own, "token": [matrix[int(p - row.first)] for p in own]})

    wanted = np.unique(np.asarray(places, np.int64))
    return _shards(spark, path).select("first", "size", "planes", "ones").mapInPandas(look_up, "place bigint, token int")
