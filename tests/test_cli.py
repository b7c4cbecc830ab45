"""The command line lists the reports and writes one."""

import os

from tidewater import __main__ as cli


def test_list_names_every_report(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_category_by_revenue" in names and "food_statistics_job" in names
    assert len(names) == len(set(names))


def test_report_writes_parquet(spark, scratch):
    from table_compare import data_root

    out = os.path.join(scratch, "fpc")
    assert cli.main(["report", "films_per_category", "--tables", os.path.join(data_root(), "sf0.001"),
                     "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
