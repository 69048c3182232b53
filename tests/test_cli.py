from datetime import date

from tidyacre.cli import build_parser, main
from tidyacre.jobs import all_jobs


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_job_prints_and_writes_result(spark, small_source, tmp_path, capsys):
    main(["sales_preview", small_source, "--count", "3", "--result", str(tmp_path)])
    assert "row_no" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).count() == 3
