"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of their names or
null values. Null and empty texts pass through every stage and produce no ids. Duplicate rows are removed only by the
second stage, which keeps one copy. Empty input produces empty output. Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from quillcast.llm.byte_bpe import encode_texts
from quillcast.llm.decontamination import drop_contaminated
from quillcast.llm.near_duplicates import drop_near_duplicates
from quillcast.llm.queries import MULTILINGUAL_RANKS
from quillcast.llm.secret_scan import mask_live_secrets
from quillcast.llm.tables import (
    corpus_job,
    read_benchmark,
    read_documents,
    read_labels,
    checkpoint_to_parquet,
)
from quillcast.llm.toxicity import drop_toxic, fit_toxicity
from quillcast.llm.vocabularies import tokenizer_file


@corpus_job
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    )


@corpus_job
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Two documents match if they share 80% of their five-word shingles, which tolerates about one changed word in
    45. The ``near_duplicate_groups`` query uses word bigrams instead and tolerates one in 18, so it drops more.
    """
    return drop_near_duplicates(docs)


@corpus_job
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


@corpus_job
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that appear to be live. Example credentials found in many sources are left unmasked."""
    return mask_live_secrets(docs)


@corpus_job
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with token ``ids`` and the token count ``n_tokens``."""
    encoded = encode_texts(docs, tokenizer_file(MULTILINGUAL_RANKS))
    return encoded.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("byte_bpe", tokenize),
]


@corpus_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
