"""Tests for text statistics against a Python reference, and for learned quality rules on held-out documents."""

from collections import Counter

import numpy as np

from daybook.llm import queries, tables
from daybook.llm.decision_lists import learn_decision_list
from daybook.llm.quality import (
    drop_low_quality,
    fit_quality_rules,
    classify_quality,
    compute_text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support.frames import create_df, read_rows

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def labels(spark, *pairs):
    return create_df(
        spark,
        LABEL_SCHEMA,
        [dict(zip(LABEL_SCHEMA, pair, strict=True)) for pair in pairs],
    )


def compute_expected_counts(text):
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(byte in b"#*$%&|<>" for byte in content),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def assert_counts(df, texts):
    actual = collect_by_doc_id(df)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert compute_expected_counts(text).items() <= actual[doc_id].items()
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_sample_counts_match_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert_counts(queries.quality_verdicts(spark, sample_dir), texts)


def test_boundary_case_counts_match_reference(spark):
    ngram = "a b c d e"
    texts = [
        f"{ngram} {generate_text(0, 40)} {ngram}",
        f"{ngram} {generate_text(0, 39)} {ngram}",
        ngram,
        ngram,
        f"{ngram} A b c d e",
        "x " * 6,
    ]
    texts += [
        "a\n \n \n\n\na\r\na\na ",
        "\x0b\n\x0b\n\x1c\n\x1c",
        " \n ",
        "#*$%&|<>@",
        *EDGE_CASE_TEXTS.values(),
    ]
    assert_counts(
        classify_quality(documents(spark, texts, partitions=1), labels(spark)),
        dict(enumerate(texts)),
    )


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    labels_df = tables.labels(spark, sample_dir)
    actual = collect_by_doc_id(
        classify_quality(
            tables.documents(spark, sample_dir), labels_df.filter("doc_id % 2 = 0")
        )
    )
    held_out = [
        (actual[row["doc_id"]], row["quality"])
        for row in read_rows(sample_dir, "labels")
        if row["doc_id"] % 2
    ]
    predictions = [
        (row["kept"], bool(quality))
        for row, quality in held_out
        if not row["base_failed"]
    ]
    assert (
        sum(predicted == label for predicted, label in predictions)
        >= 0.98 * len(predictions)
        > sum(label for _, label in predictions)
    )


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 8000)), strict=True))
    true_labels = (features["a"] > 0.9) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.04)
    model = learn_decision_list(
        {name: values[:6000] for name, values in features.items()}, noisy_labels[:6000]
    )
    assert (
        len(model.rules) <= 5 and max(len(rule.conditions) for rule in model.rules) <= 4
    ), model.sql()

    held_out = [
        dict(zip(features, row, strict=True))
        for row in zip(*features.values(), strict=True)
    ][6000:]
    predictions_df = create_df(
        spark, dict.fromkeys(features, "double"), held_out
    ).selectExpr(f"{model.sql()} IS NOT NULL")
    assert np.mean(predictions_df.toArrow()[0].to_numpy() == true_labels[6000:]) > 0.98


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(3000), "b": rng.random(3000), "constant": np.ones(3000)}
    for target in (rng.random(3000) < 0.2, np.zeros(3000, bool), np.ones(3000, bool)):
        assert not learn_decision_list(features, target).rules


def test_edge_case_rows_and_empty_table(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = labels(spark, (5, 1), (5, 0), (6, None), (None, 0), (404, 0))
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_by_doc_id(filtered_df).keys() == {
        doc_id
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if not compute_expected_counts(text)["base_failed"]
    }
    assert drop_low_quality(create_empty_documents(spark), labels_df).isEmpty()


def test_training_respects_max_examples(spark, sample_dir):
    stats_df = compute_text_statistics(tables.documents(spark, sample_dir))
    labels_df = tables.labels(spark, sample_dir)
    [full_rule], [sampled_rule] = (
        fit_quality_rules(stats_df, labels_df, max_examples).rules
        for max_examples in (10**6, 150)
    )
    assert 0 < sampled_rule.right < 0.7 * full_rule.right
