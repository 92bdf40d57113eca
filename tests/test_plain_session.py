"""Jobs in a session without any configuration."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from retailflow.plans import fashion, mining
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
for job in (mining.co_purchase_edges, fashion.customer_age_cohorts, fashion.sold_article_ids):
    job(spark, sys.argv[1]).count()
"""


def test_jobs_run_without_a_checkpoint_setting(small_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="retailflow-conf-"), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT, small_dir], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
