"""Test text counts against reference SQL, rule learning on synthetic data, and learned rules on held-out documents."""

import numpy as np
from pyspark.sql.functions import avg, col

from tallyhouse.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tallyhouse.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
UPPERCASE_RULE = Rule((Condition("capital_share", True, 0.5),))


def test_counts_match_reference_sql_on_sample_edge_case_and_long_texts(
    spark, sample_dir
):
    edge_case_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 60_000) + " ha" * 60_000]
    ).withColumn("doc_id", -1 - col("doc_id"))
    docs_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .union(edge_case_df)
    )
    assert_same_rows(
        evaluate_quality(docs_df, []).select(BASE_COLUMNS),
        run_reference_sql("base_quality_counts", docs_df),
    )


def test_base_checks_at_threshold_boundaries(spark):
    def make_text(num_unique: int, num_repeated: int) -> str:
        return " ".join([*(f"w{n}" for n in range(num_unique)), *["x"] * num_repeated])

    texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(30, 30),
        make_text(30, 31),
        make_text(47, 3),
        None,
    ]
    evaluated_df = evaluate_quality(make_documents(spark, texts), [])
    expected = [
        (49, 0, False),
        (50, 0, True),
        (60, 30, True),
        (61, 31, False),
        (50, 0, True),
        (0, 0, False),
    ]
    assert_same_rows(evaluated_df.select("n_words", "n_repeat_words", "kept"), expected)


def test_learner_recovers_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)

    def generate_examples():
        features = dict(zip("abcd", rng.random((4, 6000)), strict=True))
        return features, (features["a"] > 0.6) & (features["b"] <= 0.3) | (
            features["c"] > 0.95
        )

    features, is_target = generate_examples()
    rules = learn_rules(
        features,
        is_target ^ (rng.random(6000) < 0.03),
        min_support=6,
        min_precision=0.8,
    )
    held_out_features, held_out_labels = generate_examples()
    assert (
        np.mean(
            np.any([rule.holds(held_out_features) for rule in rules], axis=0)
            == held_out_labels
        )
        > 0.99
    )
    assert {"a", "b"} <= {condition.feature for condition in rules[0].conditions}


def test_uninformative_features_produce_no_rules():
    rng = np.random.default_rng(1)
    noise = {"random": rng.random(3000), "tied": np.ones(3000)}
    for is_target in (
        rng.random(3000) < 0.2,
        np.ones(3000, bool),
        np.zeros(3000, bool),
    ):
        assert learn_rules(noise, is_target, min_support=10, min_precision=0.8) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("id", True, 2.5),)),
        Rule((Condition("id", True, 0.5), Condition("id", False, 3.5))),
    ]
    matched_df = spark.range(4).select(first_matching_rule(rules, {"id": col("id")}))
    assert [row[0] for row in matched_df.collect()] == [
        None,
        "id > 0.5 AND id <= 3.5",
        "id > 0.5 AND id <= 3.5",
        "id > 2.5",
    ]


def test_learned_rules_separate_low_quality_from_clean_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    docs_df = docs_df.join(labels_df, "doc_id", "left_semi").repartition(8)
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = (
        evaluate_quality(docs_df, rules)
        .filter("NOT base_failed")
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    pass_rate = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate[0] < 0.03 and pass_rate[1] > 0.998


def test_training_ignores_invalid_labels_and_limits_sample_size(spark):
    docs_df = make_documents(
        spark,
        [generate_text(n).upper() if n % 2 else generate_text(n) for n in range(20)]
        + [None],
    )
    label_rows = [(n, 1 - n % 2) for n in range(20)] + [
        (0, 0),
        (1, 0),
        (None, 0),
        (2, None),
        (99, 0),
        (20, 1),
    ]
    labels_df = with_conflicting_columns(
        make_df(spark, "doc_id long, quality int", label_rows), "text", "is_junk"
    )
    rules = learn_quality_rules(
        with_conflicting_columns(docs_df.union(docs_df), "quality", "counts"), labels_df
    )
    assert_same_rows(
        drop_low_quality(docs_df, rules).select("doc_id"),
        [(n,) for n in range(0, 20, 2)],
    )
    assert (
        learn_quality_rules(docs_df, labels_df, max_labelled=1)
        == learn_quality_rules(docs_df, labels_df.limit(0))
        == []
    )


def test_filtering_preserves_duplicates_null_ids_and_extra_columns(spark):
    clean_text = generate_text(1)
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, clean_text.upper()),
            (3, None),
        ],
    )
    filtered_df = drop_low_quality(
        with_conflicting_columns(docs_df, "kept"), [UPPERCASE_RULE]
    )
    assert_same_rows(
        filtered_df,
        [
            (1, clean_text, "theirs"),
            (1, clean_text, "theirs"),
            (None, clean_text, "theirs"),
        ],
    )
    assert (
        evaluate_quality(with_conflicting_columns(docs_df, "kept"), [UPPERCASE_RULE])
        .filter("kept")
        .count()
        == 3
    )


def test_filter_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    plan = get_query_plan(
        drop_low_quality(read_table(spark, sample_dir, "documents"), [UPPERCASE_RULE]),
        capsys,
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
