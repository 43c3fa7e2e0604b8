"""End-to-end tests for the corpus pipeline. The insults and the credential are synthetic."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from quillcast.llm.byte_bpe import decode_ids
from quillcast.llm.queries import MULTILINGUAL_RANKS
from quillcast.llm.vocabularies import tokenizer_file
from quillcast.session import run_in_parallel
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.llm.test_decontamination import ITEMS, benchmark, embed_passage
from tests.llm.test_toxicity import make_labelled_corpus, make_toxicity_labels
from tests.support import assert_rows

ORIGINAL = generate_text("original", 400)
INJECTED_ROWS = [
    (50, f"{ORIGINAL} {'Grumblka snarxlo ' * 5}"),
    (51, ORIGINAL),
    (52, ORIGINAL),
    (53, replace_random_words(ORIGINAL, 0, 0.01)),
    (54, replace_random_words(ORIGINAL, 1, 0.04)),
    (55, embed_passage(ITEMS[9], 5)),
    (56, "ka lo password=Zq81Lm04Xv7TtPw2 mi"),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_pipeline(rows):
        data_dir = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": documents(spark, rows),
            "labels": make_toxicity_labels(
                spark, [key for key, _ in rows if (key or 0) >= 100]
            ),
            "benchmark": benchmark(
                spark,
                [(item_id, ITEMS[item_id], None) for item_id in range(len(rows) // 9)],
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{data_dir}/{name}.parquet")
        return corpus_pipeline.run(spark, str(data_dir))

    return run_in_parallel(
        spark,
        run_pipeline,
        [[*make_edge_case_rows(), *INJECTED_ROWS, *make_labelled_corpus(300)], []],
    )


def test_each_stage_consumes_previous_stage_output(results):
    texts = dict(INJECTED_ROWS)
    expected = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    expected += [(51, ORIGINAL), (54, texts[54]), (56, "ka lo password=[ASSIGN] mi")]
    expected += [(key, text) for key, text in make_labelled_corpus(300) if key % 7]
    decoded_df = decode_ids(results[0], tokenizer_file(MULTILINGUAL_RANKS))
    actual_df = decoded_df.select("doc_id", col("decoded").cast("string"), "n_chars")
    assert_rows(
        actual_df,
        [
            (key, text or "", None if text is None else len(text))
            for key, text in expected
        ],
    )
    assert_rows(
        decoded_df.select("score", "kept", "digest", "secrets", "`a.b`").distinct(),
        [(*["other"] * 4, 1)],
    )


def test_empty_corpus_returns_no_rows_and_same_columns(results):
    assert results[1].count() == 0 and results[1].columns == results[0].columns
