"""The command-line runner lists the queries and writes a result."""

import os

from linemill.cli import catalog, main


def test_catalog_holds_the_batch_queries():
    names = catalog()
    for name in ["word_count", "flow_totals", "join_orders_products", "lookup_join", "directory_sizes",
                 "word_count_job", "flow_daily_upsert"]:
        assert name in names


def test_run_writes_parquet(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    assert main(["run", "word_count", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_query(capsys):
    assert main(["run", "no_such_query", "/nowhere"]) == 2
