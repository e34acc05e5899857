"""Command-line entry points run the jobs and write their folders."""

from __future__ import annotations

from quarry import cli
from quarry.sources import table_path


def test_flights_command_writes_chosen_reports(spark, sf001, scratch):
    cli.main([
        "flights",
        "--flights", table_path(sf001, "flights"),
        "--airlines", table_path(sf001, "airlines"),
        "--airports", table_path(sf001, "airports"),
        "--result", scratch,
        "--reports", "2", "5",
    ])
    assert spark.read.parquet(f"{scratch}/top_routes").count() == 10
    assert len(spark.read.parquet(f"{scratch}/airline_reliability").columns) == 10


def test_tips_and_vendor_commands_write_one_file_each(spark, sf001, scratch):
    import glob

    lines = table_path(sf001, "trip_csv_lines")
    cli.main(["tips", "--lines", lines, "--result", f"{scratch}/tips"])
    cli.main(["vendors", "--lines", lines, "--result", f"{scratch}/vendors"])
    tips = glob.glob(f"{scratch}/tips/*.csv")
    assert len(tips) == 1
    with open(tips[0]) as fh:
        assert fh.readline().rstrip("\n") == "Month\tPayment type\tTips average amount"
    assert len(glob.glob(f"{scratch}/vendors/*.csv")) == 1
