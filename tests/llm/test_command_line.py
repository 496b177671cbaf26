"""Test that the CLI lists the available jobs and saves job output."""

from __future__ import annotations

import pytest

from tierscope.llm.__main__ import main


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out


def test_save_option_writes_job_output(spark, odd_dir, tmp_path):
    main(["quality_verdicts", "--tables", odd_dir, "--save", f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").filter("kept").count() == 5
