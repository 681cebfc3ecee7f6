"""End-to-end tests for the pipeline from raw documents to packed sequences."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_packing import assert_contiguous


def run(spark, data_dir, rows):
    docs_table = documents(spark, rows).toArrow()
    pq.write_table(docs_table, data_dir / "documents.parquet")
    packed_rows = (
        corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
        .drop("ids")
        .collect()
    )
    stage_tables = [
        pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for table in stage_tables:
        assert table.column_names == docs_table.column_names
        assert all(
            set(table[name].to_pylist()) <= {"own"} for name in CONFLICTING_COLUMNS
        )
    return [Counter(table["doc_id"].to_pylist()) for table in stage_tables], packed_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, generate_text(n, 200), "en", "abc"[n % 3]) for n in range(60)]
    edge_cases = [
        (60, generate_text(60, 200), None, "a"),
        (None, generate_text(61, 200)),
    ]
    edge_cases += [(62, generate_text(62, 30_000), "en", "b")]
    low_quality = [
        (100, None),
        (101, ""),
        (102, generate_text(1, 200).replace(" ", "## ")),
        (103, "and on " * 99),
    ]
    duplicates = [
        (200, rows[0][1], "en", "b"),
        (201, rows[1][1] + "\n", "en", "b"),
        edge_cases[0],
        edge_cases[0],
    ]
    near_duplicates = [
        (300, replace_random_words(rows[2][1], 0, 1), "en", "a"),
        (3, replace_random_words(rows[3][1], 0, 1), "en", "a"),
    ]
    stage_id_counts, packed_rows = run(
        spark, tmp_path, rows + edge_cases + low_quality + duplicates + near_duplicates
    )
    filtered, deduped, near_deduped, mixed = stage_id_counts

    assert filtered == Counter(
        row[0] for row in rows + edge_cases + duplicates + near_duplicates
    )
    assert filtered - deduped == Counter([200, 1, 60, 60]) and not deduped - filtered
    assert deduped - near_deduped == Counter([300, 3]) and not near_deduped - deduped
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    assert all(mixed[n] == 2 for n in range(0, 61, 3))
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == mixed
    assert_contiguous(packed_rows, 1024)


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []) == ([Counter()] * 4, [])
