"""Tests for the corpus operator CLI."""

import pyarrow.parquet as pq
import pytest

from routeloom.llm.__main__ import COMMANDS, main
from tests.llm.support import table


def test_help_lists_every_operator(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {command.__name__ for command in COMMANDS} <= set(
        capsys.readouterr().out.split()
    )


def test_command_writes_full_result(spark, tmp_path):
    table(spark, [(1, "x" * 100), (2, "x" * 100)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        main(["repeated_passages", str(tmp_path), "--output", f"{tmp_path}/result"])
        == 0
    )
    assert pq.read_table(tmp_path / "result").sort_by("doc_id")[
        "n_removed"
    ].to_pylist() == [0, 100]
