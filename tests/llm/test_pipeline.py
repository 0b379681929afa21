"""End-to-end tests of the five pipeline stages on a synthetic corpus with injected edge cases."""

import pyarrow as pa

import corpus_pipeline
from tallyhouse.llm.tables import read_table
from tallyhouse.storage.parquet import write_table
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus

LICENCE = "Anyone may copy this made-up text."


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, codec):
    clean = {n: generate_text(n, 200, line_words=200) for n in range(40)} | {
        40: generate_text(40, 50_000)
    }
    low_quality = {n: generate_text(n).replace(" ", "### ") for n in range(50, 60)} | {
        60: None,
        61: "",
        62: "too short",
    }
    dedup_cases = {n: f"{generate_text(n)}\n{LICENCE}" for n in (70, 71)} | {
        72: f"{clean[3]} And more.",
        None: generate_text(73),
    }
    rows = [
        (n, text, None, "web" if n and n % 4 else None, None)
        for n, text in (clean | low_quality | dedup_cases).items()
    ]
    labels = [(n, int(n < 50), None) for n in range(0, 60, 2)]
    data_dir = write_corpus(spark, tmp_path, documents=[*rows, rows[0]], labels=labels)

    docs_df = read_table(spark, data_dir, "documents")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_table(
            stage(spark, with_conflicting_columns(docs_df, "kept", "copy"), data_dir)
        )
        assert output_df.dtypes == docs_df.dtypes
        docs_df, texts_by_stage[name] = output_df, dict(
            output_df.select("doc_id", "text").collect()
        )

    assert texts_by_stage["quality_rules"] == clean | dedup_cases
    assert texts_by_stage["line_dedup"] == clean | dedup_cases | {71: generate_text(71)}
    assert texts_by_stage["minhash_near_dedup"] == clean | {
        70: dedup_cases[70],
        71: generate_text(71),
    }
    assert (
        texts_by_stage["source_mixing"].items()
        < texts_by_stage["minhash_near_dedup"].items()
    )
    assert (
        docs_df.filter("n_chars = length(text)").count()
        == docs_df.count()
        > len(texts_by_stage["source_mixing"])
    )

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert len(encoded) == docs_df.count()
    decoded = codec.decode(pa.array([row.token_ids for row in encoded])).to_pylist()
    assert decoded == [texts_by_stage["source_mixing"][row.doc_id] for row in encoded]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
