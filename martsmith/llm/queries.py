"""Jobs over a folder of corpus tables, one Parquet dataset each.

Every job takes ``(spark, root)``, reads the whole tables it needs and returns
one row per document or per search result.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.decontamination import find_contamination
from martsmith.llm.hash_tree import hash_tree, path_digest, root_from, row_digest
from martsmith.llm.language import learn_profiles, predict_language
from martsmith.llm.language_model import score_documents
from martsmith.llm.mixing import mix_sources
from martsmith.llm.neighbours import nearest_vectors
from martsmith.llm.secret_scan import PATTERNS, scan_secrets
from martsmith.llm.sharding import shuffle_into_shards
from martsmith.llm.simhash import near_duplicate_groups
from martsmith.llm.subwords import encode_documents
from martsmith.llm.token_files import read_token_files, write_token_files
from martsmith.llm.toxicity import score_toxicity, train_toxicity
from martsmith.llm.whitening import fixed_point, whiten_vectors
from martsmith.runtime import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per pattern and all spans as text."""
    named = [kind for kind, *_ in PATTERNS]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column | str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return scan_secrets(_table(spark, root, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in named],
        F.sha2(listed(of(*named)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 over the sources takes of every document."""
    return mix_sources(_table(spark, root, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document in a uniform shuffle into eight shards of equal row counts.

    Whole documents move to their shards; sizes and checksums are those of the texts that arrived there.
    """
    dealt = shuffle_into_shards(_table(spark, root, "documents"), 8)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return dealt.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a passage of a benchmark item, and the items."""
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    labels = _table(spark, root, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from token files.

    The tokenizer's folder is named by the environment variable ``TOKENIZER_DIR``.
    """
    files = run_folder(spark, "tokens")
    write_token_files(_table(spark, root, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts every document."""
    return score_documents(_table(spark, root, "documents"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document, the root of all, and whether each still leads to it.

    To show that changes are found, documents whose checksum of the id is a
    multiple of five are checked with their text in lower case.
    """
    docs = _table(spark, root, "documents")

    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = digest(F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(_fold("doc_id", 5) == 0, changed).alias("changed"))
    tree = hash_tree(leaves, "source", "doc_id", "leaf").withColumn("folded_root", root_from(F.coalesce("changed", "leaf"), F.col("path")))
    found = tree.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 strongest components of all distinct ones, each scaled to variance 1.

    Embeddings are rounded down to 64ths first, as they would be stored in few bits.
    """
    vectors = _table(spark, root, "embeddings").select("vec_id", fixed_point("embedding", 64, 1_000_000).alias("vector"))
    return whiten_vectors(vectors)


def document_subwords(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text they stand for.

    The vocabulary's folder is named by the environment variable ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(_table(spark, root, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
