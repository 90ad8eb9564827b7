"""Hand-worked cases: tokens, traffic lines, the reduce-side join and the lookup join.

All lines here are made up for the tests.
"""

import glob
import os

import pytest
from pyspark.sql import functions as F

from linemill.operators import lookup, orders, ordering, traffic, words
from linemill.plans import jobs

WORD_LINES = ["red fox red", " Red  fox,", "fox  ", "", "   ", "a\tb \U0001F600 ～"]
WORD_EXPECTED = ["\t3", "Red\t1", "a\tb\t1", "fox\t2", "fox,\t1", "red\t2", "～\t1", "\U0001F600\t1"]

FLOW_LINES = [
    "t1\t13600000001\thost\t100\t200\t200",
    "t2\t13600000001\thost\tsite\tnews\t10\t20\t200",
    "t3\t13700000002\t\t300\t30\t200",
    "t4\t13900000003\t7\t40\t50\t",
    "t5\t01000000004\t+5\t-2\t404",
    "t6\t13\t1\t1\t200",
]
BY_PHONE = ["01000000004\t5\t-2\t3", "13\t1\t1\t2", "13600000001\t110\t220\t330",
            "13700000002\t300\t30\t330", "13900000003\t7\t40\t47"]
BY_TOTAL = ["13\t1\t1\t2", "01000000004\t5\t-2\t3", "13900000003\t7\t40\t47",
            "13600000001\t110\t220\t330", "13700000002\t300\t30\t330"]
TIES_COLLAPSED = ["13\t1\t1\t2", "01000000004\t5\t-2\t3", "13900000003\t7\t40\t47",
                  "13600000001\t110\t220\t330"]
BY_PROVINCE = {
    "0": ["13600000001\t110\t220\t330"],
    "1": ["13700000002\t300\t30\t330"],
    "3": ["13900000003\t7\t40\t47"],
    "4": ["01000000004\t5\t-2\t3", "13\t1\t1\t2"],
}
BAD_FLOW = {
    "": "too_few_fields",
    "t\t136": "too_few_fields",
    "t\t136\tx\t2\t200": "bad_up_flow",
    "t\t136\t 1\t2\t200": "bad_up_flow",
    "t\t136\t1.5\t2\t200": "bad_up_flow",
    "t\t136\t9223372036854775808\t2\t200": "bad_up_flow",
    "t\t136\t1\t2x\t200": "bad_down_flow",
}


def _read_lines(path):
    """Lines of the part files in name order, split at LF only."""
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            text = fh.read()
        out += text.split("\n")[:-1] if text else []
    return out


def _text_lines(spark, lines, file_name="f.txt"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _log(spark, lines):
    rows = [("gw/f.dat", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    return df.withColumn("received_at", F.current_timestamp())


def test_word_count_job_file(spark, tmp_dir):
    lines = _text_lines(spark, WORD_LINES).repartition(3)
    dst = os.path.join(tmp_dir, "out")
    counts = jobs.run_word_count_job(lines, dst)
    assert _read_lines(dst) == WORD_EXPECTED
    assert counts.agg(F.sum("cnt")).first()[0] == words.tokenize(lines).count()
    with pytest.raises(Exception):
        jobs.run_word_count_job(lines, dst)


def test_word_count_combined_equals_plain(spark, tmp_dir):
    rows = [(f"f{i % 3}.txt", i + 1, line) for i, line in enumerate(WORD_LINES * 4)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    a = jobs.run_word_count_job(lines, os.path.join(tmp_dir, "a"))
    b = jobs.run_word_count_combined_job(lines.repartition(5), os.path.join(tmp_dir, "b"))
    assert _read_lines(os.path.join(tmp_dir, "a")) == _read_lines(os.path.join(tmp_dir, "b"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_tokenize_positions(spark):
    toks = words.tokenize(_text_lines(spark, [" a  b ", "", "   "])).orderBy("line_no", "position").collect()
    assert [(r.line_no, r.position, r.word) for r in toks] == [
        (1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, "")]


def test_bigrams_within_lines(spark):
    got = words.bigram_count(_text_lines(spark, ["a b a b", "b", "", "a  b"])).collect()
    assert sorted((r.first, r.second, r.cnt) for r in got) == [
        ("", "b", 1), ("a", "", 1), ("a", "b", 2), ("b", "a", 1)]


def test_flow_totals_job_file(spark, tmp_dir):
    dst, q = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "q")
    jobs.run_flow_totals_job(_log(spark, FLOW_LINES), dst, q)
    assert _read_lines(dst) == BY_PHONE


def test_flow_sorted_jobs(spark, tmp_dir):
    ranked = jobs.run_flow_sorted_job(_log(spark, FLOW_LINES), os.path.join(tmp_dir, "a"))
    assert _read_lines(os.path.join(tmp_dir, "a")) == BY_TOTAL
    assert [r.position for r in ranked.orderBy("position").collect()] == [1, 2, 3, 4, 5]
    jobs.run_flow_sorted_job(_log(spark, FLOW_LINES), os.path.join(tmp_dir, "b"), collapse_ties=True)
    assert _read_lines(os.path.join(tmp_dir, "b")) == TIES_COLLAPSED


def test_flow_partitioned_job_folders(spark, tmp_dir):
    dst = os.path.join(tmp_dir, "out")
    jobs.run_flow_partitioned_job(_log(spark, FLOW_LINES), dst)
    folders = sorted(d for d in os.listdir(dst) if d.startswith("province_id="))
    assert folders == [f"province_id={k}" for k in sorted(BY_PROVINCE)]
    for key, expected in BY_PROVINCE.items():
        assert _read_lines(os.path.join(dst, f"province_id={key}")) == expected


def test_bad_flow_lines_each_reported(spark, tmp_dir):
    log = _log(spark, list(BAD_FLOW) + FLOW_LINES)
    report = {r.line: r.reason for r in traffic.flow_line_check(log).collect()}
    assert report == BAD_FLOW
    assert traffic.parse_flow(log).count() == len(FLOW_LINES)
    q = os.path.join(tmp_dir, "q")
    jobs.run_flow_totals_job(log, os.path.join(tmp_dir, "out"), q)
    assert spark.read.parquet(q).count() == len(BAD_FLOW)


def test_order_join_job_records(spark, tmp_dir):
    files = {
        "order_a.txt": ["1\t20240105\tK1\t2", "1\t20240105\tK1\t2", "3\t20240107\tK9\t1"],
        "orders_b.txt": ["2\t20240106\tK2\t5"],
        "Order_catalog.txt": ["K1\t绿茶\t10\t4", "K2\tmug\t20\t7.5", "K2\tcup\t21\t9", "K3\tpot\t20\t12"],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    mixed = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    dst = os.path.join(tmp_dir, "out")
    jobs.run_order_join_job(mixed, dst, os.path.join(tmp_dir, "q"))
    assert _read_lines(dst) == [
        "order_id=1, dateString=20240105, p_id=K1, amount=2, pname=绿茶, category_id=10, price=4.0, flag=0",
        "order_id=1, dateString=20240105, p_id=K1, amount=2, pname=绿茶, category_id=10, price=4.0, flag=0",
        "order_id=2, dateString=20240106, p_id=K2, amount=5, pname=mug, category_id=20, price=7.5, flag=0",
    ]


def test_lookup_misses(spark):
    table = spark.createDataFrame([("k1", "a")], "p_id string, pname string")
    keyed = lookup.with_key(_text_lines(spark, ["1\tk1", "2\tk2", "3\tk2", "4\t k1"]))
    got = sorted(tuple(r) for r in lookup.lookup_misses(keyed, table).collect())
    assert got == [(" k1", 1), ("k2", 2)]


def test_tagged_union_and_split(spark):
    o = orders.parse_orders(_text_lines(spark, ["1\td\tK1\t2"], "order_x.txt"))
    p = orders.parse_products(_text_lines(spark, ["K1\tn\t3\t1.5"], "p.txt"))
    tagged = orders.tagged_union(o, p)
    assert tagged.where(F.col("pname").isNull() | F.col("date_string").isNull()).count() == 0
    sides = {r.flag: r.side for r in orders.split_by_flag(tagged).collect()}
    assert sides == {"0": "order", "1": "product"}


def test_distinct_totals_keeps_smallest_phone(spark):
    totals = spark.createDataFrame(
        [("b", 1, 1, 2), ("a", 2, 0, 2), ("c", 1, 2, 3)], "phone string, up_flow long, down_flow long, sum_flow long")
    got = sorted(tuple(r) for r in ordering.distinct_totals(totals).collect())
    assert got == [("a", 2, 0, 2), ("c", 1, 2, 3)]
