"""Test that each CLI command runs its job and publishes to the given output path. The input data is synthetic."""

import pytest

from quayside.cli import main
from quayside.queries import catalog
from quayside.sources.versioned import read_published


@pytest.fixture
def delivery(tmp_path):
    path = tmp_path / "in" / "imports.csv"
    path.parent.mkdir()
    path.write_text(
        "countryorigin_iso3,dutiablevaluephp\nCHN,10\nJPN,20\nJPN,NA\nJPN,40\n"
    )
    return str(path)


def test_report_applies_cli_options(spark, delivery, tmp_path, capsys):
    main(
        [
            "report",
            delivery,
            f"{tmp_path}/out",
            "--origin",
            "JPN",
            "--limit",
            "3",
            "--chunks",
            "2",
        ]
    )
    assert read_published(spark, f"{tmp_path}/out/matches").count() == 2
    assert "chunk_id" in capsys.readouterr().out


def test_timings_command_reads_compare_log(spark, delivery, tmp_path):
    main(["compare", delivery, f"{tmp_path}/compared"])
    main(["timings", f"{tmp_path}/compared/log", f"{tmp_path}/out", "--text"])
    assert read_published(spark, f"{tmp_path}/out/timings").count() == 4


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("load {delivery} {out} --limit 2 --encoding utf-8", "records"),
        ("infer {delivery} {out} --limit 2", "records"),
        ("clean {delivery} {out}", "records"),
        ("transcode {delivery} {out} --encoding cp1252", "files"),
        ("outcomes {tables} {out}", "summary"),
        ("timings {tables}/run_logs.parquet {out}", "timings"),
        ("export {tables} {out}", "."),
        ("merge {tables} {out}", "records"),
        ("refresh {tables} {out}", "2019-01"),
        ("assemble {tables} {out}", "logs"),
        ("stream means {tables} {out}", "means"),
        ("stream deliveries {inbox} {out}", "records"),
        ("query group_mean {tables} --output {out}", "."),
    ],
)
def test_command_publishes_output(
    spark, delivery, awkward_tables, tmp_path, command, published
):
    paths = {
        "delivery": delivery,
        "inbox": tmp_path / "in",
        "tables": awkward_tables,
        "out": tmp_path / "out",
    }
    main([arg.format(**paths) for arg in command.split()])
    assert list((tmp_path / "out" / published).glob("v*/_SUCCESS"))


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)
