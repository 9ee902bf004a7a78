"""Find passages of benchmark items in training documents.

Winnowing: of every ``window`` consecutive k-grams of words, the one with the
smallest hash is kept as a fingerprint.  Two texts that share ``k + window - 1``
words in a row keep the same k-gram there, so joining the fingerprints of
documents and items finds every shared span of that length.  Each hit is then
extended: the spans around it are compared word for word.  Everything runs in
built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.runtime import stored

#: A word: ASCII letters and digits, and everything beyond ASCII.  Frequent characters stand first, where they match fastest.
WORD = r"[a-z\x80-\x{10FFFF}0-9]+"
#: The same before letters are lower-cased.
ANY_CASE_WORD = r"[a-z\x80-\x{10FFFF}A-Z0-9]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, SMALL), F.lit(WORD), F.lit(0))


def _grams(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, size)))).otherwise(
        F.array().cast("array<bigint>")
    )


def _least(grams: str, window: int) -> Column:
    """The smallest hash of every ``window`` neighbours, each once."""
    last = F.greatest(F.size(grams) - window + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(grams, i, window))))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span: int = 10,
    k: int = 5,
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and ``items``.

    A document and an item share a passage where ``span`` consecutive words of
    the item occur in the document; an item of fewer words must occur whole.
    ``n_hit`` counts the document's words inside such passages, ``items`` lists
    the items in order.  ASCII letters are compared in lower case, and all that
    is neither an ASCII letter or digit nor beyond ASCII separates words.

    A NULL text has no words; items without words match nothing, and items with
    a NULL id are found but not listed.  Repeated rows are kept and treated alike, other
    columns are not read, and either table may be empty.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    items = stored(items.select(F.col(item_id).alias("item_id"), _words(item_text).alias("item_words")).where(F.size("item_words") > 0), "items")
    lengths = sorted(r[0] for r in items.select(F.least(F.size("item_words"), F.lit(span))).distinct().collect())  # span numbers at most

    suspects, passages = [], []
    for length in lengths:
        # Items shorter than a span keep all their words as one k-gram.
        size = k if length == span else length
        whole = F.size("item_words") >= span if length == span else F.size("item_words") == length
        own = items.where(whole).withColumn("grams", _grams("item_words", size))
        marks = stored(own.select(F.explode(_least("grams", length - size + 1)).alias("mark")).distinct(), "fingerprints")
        grams = docs.select("doc_id", "text_hash", _words("text").alias("words")).where(F.size("words") >= length)
        kept = grams.select("doc_id", "text_hash", _grams("words", size).alias("grams")).select(
            "doc_id", "text_hash", F.explode(_least("grams", length - size + 1)).alias("mark")
        )
        hits = kept.join(marks, "mark", "left_semi").groupBy("doc_id", "text_hash").agg(F.collect_set("mark").alias("marks"))
        suspects.append(hits.withColumn("length", F.lit(length)).withColumn("k", F.lit(size)))
        starts = F.explode(F.sequence(F.lit(1), F.size("item_words") - length + 1))
        passage = own.select("item_id", "item_words", starts.alias("at")).select("item_id", F.slice("item_words", "at", length).alias("passage"))
        passages.append(passage.groupBy("passage").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    counted = docs.select("doc_id", "text_hash", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_CASE_WORD)).cast("bigint").alias("n_words"))
    if not lengths:
        nothing = F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>")
        return counted.select("*", F.lit(0).cast("bigint").alias("n_hit"), nothing.alias("items"))

    found = stored(_union(suspects), "suspects")
    passages = stored(_union(passages), "passages")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["text_hash"] == found["text_hash"])
    near = docs.join(found, same).select(docs["doc_id"], docs["text_hash"], _words("text").alias("words"), "marks", "length", "k")
    hits = _extended(near).join(passages, "passage").groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("at", "length"))).alias("spans"), F.collect_set("item_ids").alias("item_ids")
    )
    hits = stored(hits.select("doc_id", "text_hash", _covered("spans").alias("n_hit"), F.array_distinct(F.flatten("item_ids")).alias("items")), "hits")
    same = counted["doc_id"].eqNullSafe(hits["doc_id"]) & (counted["text_hash"] == hits["text_hash"])
    return counted.join(hits, same, "left").select(
        counted["doc_id"],
        counted["text_hash"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.sort_array(F.coalesce("items", F.array())).alias("items"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def _extended(near: DataFrame) -> DataFrame:
    """The runs of ``length`` words around every fingerprint hit: ``at`` and ``passage``."""
    size = F.size("words")
    grams = F.transform(F.sequence(F.lit(1), size - F.col("k") + 1), lambda i: F.xxhash64(F.slice("words", i, F.col("k"))))
    near = near.withColumn("grams", grams)
    places = F.filter(F.transform("grams", lambda g, i: F.when(F.array_contains("marks", g), i + 1)), lambda i: i.isNotNull())
    near = near.withColumn("places", places)
    around = F.transform("places", lambda p: F.sequence(F.greatest(p + F.col("k") - F.col("length"), F.lit(1)), F.least(p, size - F.col("length") + 1)))
    near = near.withColumn("at", F.explode(F.array_distinct(F.flatten(around))))
    return near.select("doc_id", "text_hash", "at", "length", F.slice("words", F.col("at"), F.col("length")).alias("passage"))


def _covered(spans: str) -> Column:
    """Words inside spans that are sorted by their start and may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(done: Column, s: Column) -> Column:
        end = F.greatest(done["end"], s["at"] + s["length"] - 1)
        return F.struct(end.alias("end"), (done["words"] + end - F.greatest(done["end"], F.least(s["at"] - 1, end))).alias("words"))

    return F.aggregate(spans, start, add, lambda s: s["words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item.

    All columns stay as they are; options are those of :func:`find_contamination`.
    """
    found = find_contamination(docs, items, doc_id, text, **options).where("n_hit > 0")
    found = stored(found.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).distinct(), "contaminated")
    return docs.join(found, docs[doc_id].eqNullSafe(found["_doc"]) & (F.xxhash64(docs[text]) == found["_hash"]), "left_anti")
