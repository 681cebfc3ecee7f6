"""Tests for behaviour shared by all corpus jobs."""

import pyarrow.parquet as pq
import pytest

from gridtally import cli
from gridtally.llm import jobs

JOBS = cli.jobs([jobs])


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, corpus_dir, tmp_path, name):
    for table in ("documents.parquet", "labels.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{table}").empty_table(), tmp_path / table
        )
    options = cli.build_parser([jobs]).parse_args([name, "--data-dir", str(tmp_path)])
    assert options.job(spark, options.data_dir).collect() == []
