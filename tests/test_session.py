import os
import subprocess
import sys

import pytest

from ridgeline.session import checkpoint_root

JOB = """
from ridgeline.session import build_session, checkpoint_root, materialize
spark = build_session("local[1]")
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialize(spark.range(3), "three").count() == 3 and checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_a_local_session_needs_no_settings(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    subprocess.run([sys.executable, "-c", JOB], check=True, timeout=120, env={**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": path})


def test_a_cluster_without_a_shared_folder_is_refused():
    class Cluster:
        master = "spark://somewhere"
        conf = {}

        def getCheckpointDir(self):
            return None

    session = Cluster()
    session.sparkContext = session
    with pytest.raises(RuntimeError, match="share"):
        checkpoint_root(session)
