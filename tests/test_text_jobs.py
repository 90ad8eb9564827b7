"""Every file-to-file job from a folder of text files to text files. The lines are made up."""

import glob
import os

import pytest

from linemill import cli

LOG = "1772409600000\t13600000001\tc\t5\t7\t200\n1772409600000\t13900000002\tc\t1\t2\t200\nbad\n1772409600000\t13600000001\tc\t1\t1\t200\n"
MIXED = {"order_1.txt": "1\t20260302\tP1\t2\n2\t20260302\tP9\t1\n", "catalog.txt": "P1\tmug\t3\t4\n"}
JOBS = {
    "word_count": ({"a/x.txt": "b a\n", "y.txt": "a\n\n"}, ["\t1", "a\t2", "b\t1"]),
    "word_count_combined": ({"a/x.txt": "b a\n", "y.txt": "a\n\n"}, ["\t1", "a\t2", "b\t1"]),
    "flow_totals": ({"gw/x.dat": LOG}, ["13600000001\t6\t8\t14", "13900000002\t1\t2\t3"]),
    "flow_sorted": ({"gw/x.dat": LOG}, ["13900000002\t1\t2\t3", "13600000001\t6\t8\t14"]),
    "flow_partitioned": ({"gw/x.dat": LOG}, ["13600000001\t6\t8\t14", "13900000002\t1\t2\t3"]),
    "order_join": (MIXED, ["order_id=1, dateString=20260302, p_id=P1, amount=2, pname=mug, category_id=3, price=4.0, flag=0"]),
    "order_lookup": ({"e.txt": "7\tP1\t2\n8\tP2\t1\nx\n"}, ["7\tP1\t2\tmug", "8\tP2\t1\tnull"]),
}


def written(out):
    parts = sorted(glob.glob(f"{out}/**/part-*", recursive=True))
    return [line for part in parts for line in open(part, encoding="utf-8").read().split("\n")[:-1]]


@pytest.mark.parametrize("name", JOBS)
def test_job_from_text_to_text(spark, tmp_dir, name):
    files, expected = JOBS[name]
    for path, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(tmp_dir, "in", path)), exist_ok=True)
        with open(os.path.join(tmp_dir, "in", path), "w") as fh:
            fh.write(text)
    with open(os.path.join(tmp_dir, "lookup.txt"), "w") as fh:
        fh.write("P1,mug\n\n")
    out = os.path.join(tmp_dir, "out")
    cli.run_text_job(spark, name, os.path.join(tmp_dir, "in"), out, os.path.join(tmp_dir, "lookup.txt"))
    assert written(out) == expected
    with pytest.raises(FileExistsError):
        cli.run_text_job(spark, name, os.path.join(tmp_dir, "in"), out, os.path.join(tmp_dir, "lookup.txt"))
