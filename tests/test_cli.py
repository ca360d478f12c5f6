from datetime import datetime

import pytest

from ledgerhound import cli
from ledgerhound.sources.warehouse import Warehouse
from tests.support import payment, collect_sorted_rows


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_describes_every_query():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and query.__doc__
        for name, query in cli.get_query_registry().items()
    )


def test_job_accepts_directory_and_run_time_arguments(spark, bank, output, tmp_path):
    input_dir = bank(bank_transactions=[payment("t1", 7000)])
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "run_detection",
            input_dir,
            "--output-dir",
            output,
            "--run-time",
            "2026-05-04 03:02",
            "--save-to",
            result_dir,
        ]
    )
    assert collect_sorted_rows(Warehouse(spark, output).fraud_alerts, "created_at") == [
        (datetime(2026, 5, 4, 3, 2),)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(result_dir), "transaction_id", "new_severity"
    ) == [("t1", "High")]


def test_report_is_printed_to_stdout(bank, capsys):
    cli.main(["severity_tiers", bank(bank_transactions=[payment("t1", 9000)])])
    assert "Critical" in capsys.readouterr().out


def test_write_job_requires_output_dir(empty_bank):
    with pytest.raises(SystemExit):
        cli.main(["publish_tables", empty_bank])
