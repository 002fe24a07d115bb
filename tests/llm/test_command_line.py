"""Tests for running a corpus job from the command line."""

import pyarrow.parquet as pq

from tallyhouse.llm import __main__ as command_line
from tests.llm.corpora import read_sample_rows


def test_job_writes_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["document_fingerprints", small_dir, str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result").num_rows == len(
        read_sample_rows(small_dir)
    )
