"""Test the document separator scan against a sequential reference implementation."""

import numpy as np
import pytest

from offerrank.llm.token_counts import document_lengths, list_token_files
from offerrank.sources.storage import create_small_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_tuples

END_TOKEN = 9
FILES = {
    "plain": [1, 2, END_TOKEN, 3, END_TOKEN],
    "empty_documents": [END_TOKEN, END_TOKEN, 5, END_TOKEN, END_TOKEN],
    "unterminated": [1, END_TOKEN, 2, 3, 4, 5, 6],
    "no_separator": [4] * 13,
    "long": [1, END_TOKEN, *[2] * 41, END_TOKEN, 3, END_TOKEN],
    "separator_bytes_across_tokens": [END_TOKEN << 8, 0, END_TOKEN],
    "random": np.random.default_rng(0).integers(0, 10, 300).tolist(),
    "empty": [],
}


def split_documents_sequentially(tokens: list[int]) -> list[tuple]:
    documents, start = [], 0
    for offset, token in enumerate(tokens):
        if token == END_TOKEN:
            documents.append((len(documents), start, offset - start, True))
            start = offset + 1
    return documents + [(len(documents), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 4), (">u4", 7), ("<u2", 1_000)]
)
def test_document_lengths_match_reference_for_any_block_size(
    spark, at_scale, tmp_path, dtype, block_tokens
):
    for name, tokens in FILES.items():
        np.array(tokens, dtype).tofile(tmp_path / f"{name} 1.bin")
    files_df = list_token_files(spark, str(tmp_path))
    files_df = add_conflicting_columns(
        files_df.union(files_df).union(
            create_small_dataframe(spark, [(None, 2)], "path string, length long")
        )
    )
    expected = [
        (f"file:{tmp_path}/{name} 1.bin", *row)
        for name in FILES
        for row in split_documents_sequentially(FILES[name])
    ]
    assert sorted(
        collect_tuples(document_lengths(files_df, END_TOKEN, dtype, block_tokens))
    ) == sorted(expected)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert document_lengths(list_token_files(spark, str(tmp_path)), END_TOKEN).isEmpty()


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\1\0\2")
    with pytest.raises(Exception, match="ends inside a token"):
        document_lengths(list_token_files(spark, str(tmp_path)), END_TOKEN)
