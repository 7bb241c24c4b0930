from starmart.__main__ import main, query_names
from worked_example import write_feeds


def test_query_names_cover_the_jobs():
    names = query_names()
    assert len(names) >= 86
    assert "category_sales" in names and "build_warehouse" in names and "warehouse" not in names


def test_build_and_run_from_the_command_line(spark, tmp_path, capsys):
    staging = write_feeds(spark, str(tmp_path / "feeds"))
    assert main(["build", staging, str(tmp_path / "wh"), "--database", "cli_test"]) == 0
    assert spark.table("cli_test.fact_salesactual").count() == 10
    assert main(["run", "category_sales", staging, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
    assert main(["list"]) == 0
    assert "bonus_allocations" in capsys.readouterr().out
