from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayline import cli
from quayline.catalog import get_jobs
from quayline.datasets import CLICKSTREAM
from quayline.sinks.day_store import published
from quayline.streaming.publishing import ClickStream
from tests import made_up
from tests.support import make_arrow_table, sorted_rows, write_tables


def test_runs_job_with_options(spark, awkward_dir, root):
    assert (
        cli.main(
            [
                "rate_quotes",
                "--data-dir",
                awkward_dir,
                "--codes",
                "EUR",
                "USD",
                "--result",
                root,
            ]
        )
        == 0
    )
    assert {row.currency for row in spark.read.parquet(root).collect()} == {
        "EUR",
        "USD",
    }


def test_prints_result_when_no_output_path_is_given(spark, awkward_dir, capsys):
    assert (
        cli.main(
            [
                "preview_workbook",
                "--data-dir",
                awkward_dir,
                "--file-path",
                "clickstream/0.xlsb",
            ]
        )
        == 0
    )
    assert "[4.0, s3, /, 45958.0, mobile, Here]" in capsys.readouterr().out


def test_job_failure_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert (
        cli.main(
            ["clean_transactions", "--data-dir", write_tables(tmp_path), "--strict"]
        )
        == 1
    )
    assert "No response of the exchange-rate service is ok" in caplog.text


def test_stream_processes_only_new_files(spark, tmp_path, root, caplog):
    source_dir = tmp_path / "raw_clickstream.parquet"
    source_dir.mkdir()
    command = ["run_stream", "--data-dir", str(tmp_path), "--root", root, "--name"]
    for batch_index in range(2):
        clicks = [
            (batch_index, "s", "/", time, None, None, made_up.day(0))
            for time in ("2025-10-27", None)
        ]
        pq.write_table(
            make_arrow_table(clicks, CLICKSTREAM.raw_schema),
            source_dir / f"{batch_index}.parquet",
        )
        assert cli.main([*command, "clickstream"]) == 0
    assert sorted_rows(ClickStream(spark, root).result().groupBy("route").count()) == [
        ("no_time", 2),
        ("published", 2),
    ]
    assert (
        cli.main([*command, "clicks"]) == 1
        and "Choose from transactions, clickstream" in caplog.text
    )


@pytest.mark.parametrize("name", get_jobs())
def test_every_job_has_help_and_readme_entry(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--result" in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text()
