"""End-to-end tests that run synthetic documents through every pipeline stage."""

import os
import random
import string

import tokenizers

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from daybook.llm.queries import TOKENIZER_FILE
from daybook.llm.scratch import materialize
from tests.helpers import sort_rows
from tests.llm.corpora import with_conflicting_columns

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def make_source(spark, source_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema).coalesce(1)
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)

    def make_sentence(n_words):
        words = (
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)
        )
        return " ".join(words) + "."

    original = make_sentence(200)
    passage = make_sentence(60)
    suffix = make_sentence(90)
    benchmark_text = make_sentence(30)
    long_text = f"{make_sentence(50_000)}\n{passage}"
    null_id_text = make_sentence(40)
    texts = [
        (1, original),
        (1, original),
        (2, original + " more"),
        (3, long_text),
        (None, null_id_text),
    ]
    texts += [(4, f"{passage}\n{suffix}"), (5, f"{make_sentence(40)} {benchmark_text}")]
    texts += [(6, None), (7, ""), (8, " | ".join(make_sentence(40).split()))]
    source = make_source(spark, tmp_path, benchmark=[(1, benchmark_text)])
    docs_df = spark.createDataFrame(
        [(*row, None, "web", None) for row in texts], TABLE_SCHEMAS["documents"]
    )

    ids_per_stage = []
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), source))
        assert docs_df.columns == DOCUMENT_COLUMNS
        ids_per_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_per_stage == [
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 3, 4],
    ]
    expected_texts = {1: original, 3: long_text, 4: suffix, None: null_id_text}
    expected_rows = [
        (doc_id, text, None, "web", len(text))
        for doc_id, text in expected_texts.items()
    ]
    assert sort_rows(docs_df.collect()) == expected_rows

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    encoded_df = STAGES[-1][1](spark, with_conflicting_columns(docs_df), source)
    expected_tokens = {
        i: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for i, text in expected_texts.items()
    }
    assert dict(encoded_df.select("doc_id", "token_ids").collect()) == expected_tokens


def test_run_on_empty_tables(spark, tmp_path):
    assert run(spark, make_source(spark, tmp_path)).collect() == []
