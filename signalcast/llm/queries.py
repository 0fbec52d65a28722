"""Jobs over a folder of corpus tables (``documents``, ``labels``, ``embeddings``): ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.llm import chat, mixing, ngram_scores, pieces, pseudonyms, quality, repeats, resampling, secret_scan, sharding
from signalcast.llm.similarity import similar_groups
from signalcast.llm.vector_links import link_vectors
from signalcast.llm.vector_search import nearest
from signalcast.session import Workspace

N_SHARDS = 40
KEEP_FROM = 0.3  # quality score from which a document stays


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and sums up what was recovered from each."""
    return chat.read_back(chat.format_conversations(conversations))


def tokenizer_model(path: str | None = None) -> bytes:
    """The SentencePiece model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and gives digests of both."""
    model = tokenizer_model()
    encoded = pieces.encode(_read(spark, tables_dir, "documents"), "text", model, keep=["doc_id"])
    summed = encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256),
        }
    )
    decoded = pieces.decode(summed, "ids", model, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def rotating_weights(sources: list) -> list[int]:
    """Weights 3, 1, 2, repeating, for sources in order."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    counted = _read(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    work = Workspace(spark, "word-counts")
    counted = work.table(counted, "words")  # the texts are read once
    mixed = mixing.mix_sources(counted, "source", "doc_id", F.col("words"), rotating_weights)
    return work.result(mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(_read(spark, tables_dir, "documents"), "doc_id", "text", words=3, per_cent=90)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents, one row each, with the chance that they are real."""
    docs = _read(spark, tables_dir, "documents")
    return secret_scan.fit_scanner(docs, "text", "source").findings(docs, "doc_id", "text", "source")


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by keyed pseudonyms.

    Without a ``key`` each run draws a secret one that nobody keeps: values stay linked within its result only.
    """
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, "text", key or secrets.token_hex(32))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    """Rules fitted on the labelled documents that are not held out."""
    names = quality.text_statistics(F.col("text"))
    described = docs.select("doc_id", *(c.alias(n) for n, c in names.items())).where(~held_out())
    return quality.fit_rules(described.join(labels.select("doc_id", "quality"), "doc_id"), list(names), "quality", "doc_id")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _read(spark, tables_dir, "documents")
    model = quality_model(docs, _read(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score_text(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 40 shards of near-equal bytes; equal texts are neighbours."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", size.alias("size"))
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    digest = F.xxhash64("text").alias("text_hash")  # rows move without their texts
    placed = sharding.shard_by_bytes(docs.select("doc_id", "size", "text_crc32", digest), F.col("size"), ["text_hash"], "doc_id", N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, and the one of each group to keep."""
    return link_vectors(_read(spark, tables_dir, "embeddings"), "vec_id", "embedding", cosine=0.95)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    return nearest(_read(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in every document, and digests of all runs and of the collapsed text."""
    found = repeats.collapse_repeats(docs.select("doc_id", "text"), "text")
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("l"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    length, start, period = (F.array_max(order)[name] for name in "lsp")
    line = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"),
        (-period).alias("period"), F.floor(length * 1000 / -period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", line), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def modelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a word model of six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = ngram_scores.score_texts(_read(spark, tables_dir, "documents"), "doc_id", "text", ~held_out)
    return scored.withColumn("held_out", held_out)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of the documents drawn to resemble the benchmark texts, with every document's likeness."""
    target = _read(spark, tables_dir, "benchmark")
    return resampling.resample(_read(spark, tables_dir, "documents"), target, "doc_id", "text", per_cent=5)
