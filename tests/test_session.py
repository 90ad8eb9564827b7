"""The shared folder: read from the session, with a local fallback when none is set."""

import os
import subprocess
import sys
import tempfile

from linemill.session import scratch_path, shared_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from linemill.session import local_session, shared_dir
spark = local_session(1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
base = shared_dir(spark)
print(base)
print(spark.range(5).checkpoint(eager=True).count())
"""


def test_scratch_paths_are_fresh(spark):
    base = shared_dir(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_local_fallback_without_a_configured_folder():
    conf_dir = tempfile.mkdtemp(prefix="linemill-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir)
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = done.stdout.strip().splitlines()
    assert "linemill-" in lines[-2]
    assert lines[-1] == "5"
