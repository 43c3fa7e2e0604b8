"""Queries that apply each corpus operator to a full table in a data directory and return flat rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    crc32,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    zeroifnull,
)

from quillcast.llm import personal_data, secret_scan
from quillcast.llm.byte_bpe import decode_ids, encode_texts
from quillcast.llm.collocations import mine_collocations
from quillcast.llm.decontamination import find_leaks
from quillcast.llm.edit_fingerprints import cluster_by_edit_distance
from quillcast.llm.near_duplicates import cluster_near_duplicates
from quillcast.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from quillcast.llm.sharding import assign_shards
from quillcast.llm.spans import span_report
from quillcast.llm.tables import (
    corpus_job,
    read_benchmark,
    read_documents,
    read_labels,
    sanitised_text,
)
from quillcast.llm.token_counts import count_tokens
from quillcast.llm.token_store import open_token_store, write_token_store
from quillcast.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from quillcast.llm.vocabularies import tokenizer_file
from quillcast.session import make_scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
END_ID = 2
SHARDS = 8


@corpus_job
def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    ranks_file = tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    return decode_ids(
        encode_texts(read_documents(spark, data_dir), ranks_file), ranks_file
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@corpus_job
def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts that exceed the model's context window."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    )
    return token_counts.select(
        "doc_id",
        octet_length(sanitised_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


@corpus_job
def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard.

    ``grown_shard`` is null because balancing by size does not guarantee stable assignments when a shard is added.
    """
    documents = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(sanitised_text())
    )
    return assign_shards(documents, SHARDS, carry=["text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


@corpus_job
def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then fetch each document by key and return its offset, length and checksum."""
    documents = read_documents(spark, data_dir)
    path = output or make_scratch_path(spark, "token-store")
    write_token_store(
        documents, path, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    fetched = open_token_store(path).fetch(documents, packed=True)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


@corpus_job
def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each text, with counts of emails, IP addresses, card numbers and phone numbers."""
    detections = personal_data.find_personal_data(read_documents(spark, data_dir))
    return detections.select("doc_id", *span_report("spans", personal_data.BASE_KINDS))


@corpus_job
def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each text, with counts of likely live secrets and widely copied examples."""

    def count_by_verdict(verdict: str) -> Column:
        return size(
            F.filter("secrets", lambda secret: secret["verdict"] == verdict)
        ).cast("long")

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *span_report("secrets", secret_scan.BASE_KINDS),
        count_by_verdict("live").alias("n_live"),
        count_by_verdict("example").alias("n_example"),
    )


@corpus_job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs that share 80% of their word bigrams, and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir), words=2)


@corpus_job
def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs within a small character edit distance."""
    return cluster_by_edit_distance(read_documents(spark, data_dir))


@corpus_job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 25% ``held_out`` split are excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(documents, read_labels(spark, data_dir).where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


@corpus_job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and evidence for the best match."""
    documents = read_documents(spark, data_dir)
    best_match = F.max(struct("overlap", "answer_found", "cosine", "item_id")).alias(
        "best"
    )
    leaks = find_leaks(documents, read_benchmark(spark, data_dir)).distinct()
    leaks_by_document = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_document.hint("merge"), "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


@corpus_job
def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association score, with a minimum frequency of 10."""
    return mine_collocations(read_documents(spark, data_dir))


@corpus_job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels in the 20% ``held_out`` split are excluded from training.

    The only metadata feature is the text length, which is recomputed so that scores depend on the text alone.
    """
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_documents(spark, data_dir).withColumn(
        "n_chars", length(sanitised_text())
    )
    model = fit_quality_model(
        documents, read_labels(spark, data_dir).where(~held_out), metadata=["n_chars"]
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
