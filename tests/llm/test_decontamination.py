"""Test decontamination against brute-force SQL that compares every word n-gram with every benchmark window."""

import random
from importlib.resources import files

import pyarrow.parquet as pq

from daybook.llm import decontamination, queries
from daybook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    run_corpus_sql,
    create_empty_documents,
    make_document_rows,
    create_edge_case_documents,
    generate_text,
)
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
)

CONTAMINATION_SQL = (
    files("daybook.llm").joinpath("sql/benchmark_contamination.sql").read_text()
)
BENCHMARK_ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def items(spark, *texts):
    return create_df(
        spark,
        BENCHMARK_ITEM_SCHEMA,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir),
        run_corpus_sql(CONTAMINATION_SQL, sample_dir),
    )


def test_varied_item_lengths_with_small_vocabulary_match_sql(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        generate_text(seed, length, vocabulary=4)
        for seed, length in enumerate([*range(1, 16), 13, 30, 40])
    ]
    benchmark = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate([*texts[1:], "Éa, b", "", "?!", None])
    ]
    benchmark += [
        benchmark[12],
        {"item_id": 12, "text": "another text"},
        {"item_id": None, "text": "no id"},
    ]
    docs = [
        f"{generate_text(seed, seed, 6)} {rng.choice(texts).upper()}-{generate_text(seed, 9, 6)}"
        for seed in range(60)
    ]
    docs += [
        *texts,
        texts[-1][3:],
        texts[-1][:-3],
        "éa b",
        "ÉA_B",
        "there is no id",
        "another text",
        "",
        None,
    ]
    pq.write_table(
        create_arrow_table(BENCHMARK_ITEM_SCHEMA, benchmark),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, make_document_rows(docs)),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        queries.benchmark_contamination(spark, str(tmp_path)),
        run_corpus_sql(CONTAMINATION_SQL, tmp_path),
    )


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = generate_text(0, 13)
    docs = documents(
        spark,
        [
            f"{item} {generate_text(1, 247)}",
            f"{generate_text(1, 248)} {item}",
            item.rsplit(" ", 1)[0],
        ],
    )
    rows_by_id = collect_by_doc_id(find_contamination(docs, items(spark, item)))
    assert [
        (row["n_hit"], row["contaminated"]) for _, row in sorted(rows_by_id.items())
    ] == [
        (13, True),
        (13, False),
        (0, False),
    ]
    assert rows_by_id[1]["spans"] == [{"start": 248, "end": 261}]


def test_lower_containment_threshold_matches_items_with_one_changed_word(spark):
    words = generate_text(0, 40).split()
    one_edit_texts = [
        " ".join(
            ["before", *words[:position], "other", *words[position + 1 :], "after"]
        )
        for position in range(40)
    ]
    two_edit_text = " ".join(
        [*words[:10], "other", *words[11:25], "other", *words[26:]]
    )
    docs = documents(spark, [*one_edit_texts, two_edit_text])
    benchmark = items(spark, " ".join(words))
    rows_by_id = collect_by_doc_id(
        find_contamination(docs, benchmark, window=100, containment_percent=80)
    )
    assert [rows_by_id[doc_id]["n_hit"] for doc_id in range(41)] == [40] * 40 + [0]


def test_prefix_shingles_exclude_common_phrases(spark):
    common_phrase = generate_text(0, 9)
    rare_suffix = generate_text(1, 4)
    docs = documents(
        spark,
        [f"{common_phrase} {generate_text(seed, 5)}" for seed in range(2, 30)]
        + [f"{common_phrase} {rare_suffix}"],
    )
    windows = decontamination._build_benchmark_windows(
        items(spark, f"{common_phrase} {rare_suffix}"), 13
    )
    [prefix] = collect_rows(
        decontamination._select_prefix_shingles(docs, windows, 5, 100)
    )
    assert prefix["shingle"] not in common_phrase


def test_drop_contaminated_handles_edge_cases(spark):
    docs = create_edge_case_documents(spark)
    clean_docs = drop_contaminated(
        docs, items(spark, EDGE_CASE_TEXTS[5], EDGE_CASE_TEXTS[4][-200:])
    )
    assert clean_docs.columns == docs.columns
    assert collect_by_doc_id(clean_docs).keys() == EDGE_CASE_TEXTS.keys() - {5, 6}


def test_empty_tables(spark):
    assert find_contamination(
        create_empty_documents(spark), items(spark, "an item")
    ).isEmpty()
    [row] = collect_rows(
        find_contamination(documents(spark, ["two words"]), items(spark))
    )
    assert row == {
        "doc_id": 0,
        "n_words": 2,
        "n_hit": 0,
        "spans": [],
        "item_ids": [],
        "contaminated": False,
    }
