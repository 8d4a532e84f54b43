"""End-to-end CLI tests, from input files to written results. The WARC archive is synthetic."""

import gzip

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerrank.llm import warc
from offerrank.llm.__main__ import main
from tests.llm.corpus import write_corpus
from tests.support import collect_tuples


def read_job_result(
    job: str, data_dir, columns: list[str], *options: str
) -> list[tuple]:
    main([job, "--data", str(data_dir), "--output", f"{data_dir}-out", *options])
    return sorted(
        collect_tuples(pq.read_table(f"{data_dir}-out/results/{job}", columns=columns))
    )


def test_runs_job_on_parquet_tables(spark, tmp_path):
    write_corpus(tmp_path, documents=[(1, "SPDX-License-Identifier: MIT"), (2, None)])
    assert read_job_result("document_licences", tmp_path, ["doc_id", "licences"]) == [
        (1, ["MIT"]),
        (2, []),
    ]


def test_token_file_job_requires_separator(spark, tmp_path, capsys):
    np.array([1, 2, 70_000, 3, 70_000], "<u4").tofile(tmp_path / "tokens.bin")
    options = "--separator", "70000", "--dtype", "<u4"
    assert read_job_result(
        "token_file_lengths", tmp_path, ["doc_no", "n_tokens"], *options
    ) == [(0, 2), (1, 1)]
    with pytest.raises(SystemExit):
        read_job_result("token_file_lengths", tmp_path, [])
    assert "needs --separator" in capsys.readouterr().err


def test_converts_external_archives_to_splittable_format(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "first crawl.warc.gz").write_bytes(gzip.compress(record * 3))
    assert read_job_result("splittable_archives", tmp_path, ["n_records", "error"]) == [
        (3, None)
    ]
    records = warc.read_records(warc.read_index(spark, f"{tmp_path}-out/warc"))
    assert collect_tuples(records.select("payload")) == [(b"hi",)] * 3
