"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.llm import (
    byte_pair,
    fingerprints,
    line_dedup,
    merkle,
    packing,
    quality_rules,
    repeated_passages,
    shingle_join,
    token_alignment,
    token_counts,
    toxicity,
    vector_links,
    warc,
)
from dqimpact.llm.shipping import ship_package

TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by key, from whose labels nothing is learned."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def filter_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(quality_rules.measure_texts(_documents(spark, tables_dir)))


def encode_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, as digests, and the digest of the text decoded from them."""
    ranks = byte_pair.default_rank_file()
    coded = byte_pair.decode(byte_pair.encode(_documents(spark, tables_dir), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    counts = token_counts.count_tokens(_documents(spark, tables_dir), token_counts.default_model_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document.

    The edited copy has its second half replaced by the beginning of the next document, which shows
    how far the likeness falls when half of a text changes.
    """
    docs = _documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sketched = fingerprints.with_sketch(docs, "text", "sketch")
    edited = fingerprints.with_next(sketched, "doc_id", ["text", "sketch"], ranges).selectExpr(
        "doc_id",
        "CAST(length(text) AS BIGINT) AS n_chars",
        """concat(left(text, length(text) - CAST(floor(length(text) / 2) AS INT)),
                  left(next_text, CAST(floor(length(text) / 2) AS INT))) AS edited""",
        "sketch",
        "next_sketch",
    )
    return fingerprints.with_sketch(edited, "edited", "edited_sketch").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("sketch").alias("fingerprint"),
        fingerprints.as_text("edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance("sketch", "edited_sketch").alias("near_edited"),
        fingerprints.resemblance("sketch", "next_sketch").alias("near_next"),
    )


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that at least three documents share."""
    docs = _documents(spark, tables_dir)
    store = line_dedup.LineStore(spark)
    store.add(docs)
    return store.clean(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~is_held_out())
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("bigint").alias("n_passages"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and read the archives back."""
    ship_package(spark)
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return warc.read_archives(warc.archive_pages(pages, date)).select(
        F.expr("try_cast(key AS BIGINT)").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.expr("try_cast(refers_to AS BIGINT)").alias("refers_to"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    pieces = packing.tokenize(_documents(spark, tables_dir), packing.default_tokenizer_file())
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(summed, ["doc_id", "piece"])


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 percent common three-word shingles."""
    return shingle_join.group_similar(_documents(spark, tables_dir), shingle_words=3, percent=90)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 400 or more bytes that occur elsewhere, too."""
    return repeated_passages.remove_repeats(_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents with a tree for each language, and a check of every document's proof.

    To show that the check notices changes, about one document in seven is checked with a wrong ``n_chars``.
    """
    docs, n_chars = _documents(spark, tables_dir), F.col("n_chars").cast("bigint")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaf = lambda size: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), size, F.col("text"))
    rows = docs.select("doc_id", "lang", leaf(n_chars).alias("leaf"), F.when(tampered, leaf(n_chars + 1)).alias("seen"))
    return merkle.prove_rows(rows, "leaf", "lang", "doc_id", keep=("seen",)).select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(merkle.proof_text(), 256).alias("proof_sha256"),
        merkle.folded_root(F.coalesce("seen", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def group_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    ship_package(spark)
    return vector_links.link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), cosine=0.95)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how common these pairs are."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    return token_alignment.align_tokens(docs, *token_alignment.default_files()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
