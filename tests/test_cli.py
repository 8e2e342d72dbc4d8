"""The command line lists every (spark, folder) job and runs one."""

from __future__ import annotations

from warehouse import data_dir
from martkit.__main__ import jobs, main


def test_lists_jobs_of_spark_and_folder_only():
    names = jobs()
    assert {"monthly_order_metrics", "nightly_refresh", "late_loaded_lines"} <= set(names)
    assert "nightly_run" not in names and "current_orders" not in names


def test_runs_a_job_and_writes_its_result(spark, scratch):
    main(["fact_extent", data_dir("sf0.001"), "--write", f"{scratch}/extent"])
    assert spark.read.parquet(f"{scratch}/extent").first()["row_count"] > 0
