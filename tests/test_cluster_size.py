"""The same rows give the same forest on any number of cores."""

from __future__ import annotations

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCORES = """
import sys, tempfile
from riskframe.operators import models as ml
from riskframe.plans.models import labelled_split
from riskframe.session import build_session

cores, tables_dir = sys.argv[1:]
spark = build_session(f"local[{cores}]", shuffle_partitions=int(cores))
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-tests-"))
train, test = labelled_split(spark, tables_dir)
model = ml.fit_forest(train, params=ml.ForestParams(num_trees=10, max_depth=5), part_rows=5)
assert ml.fit_parts(train.count(), 5) > ml.LEAST_FIT_PARTS
for row in ml.score_batch(model, test, keep=["line_id"]).orderBy("line_id").collect():
    print("score", row["line_id"], row["probability"])
"""


def scores(cores: int, tables_dir: str) -> list[str]:
    """Scores of a forest fitted in a session of its own."""
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", SCORES, str(cores), tables_dir], env=env, check=True, capture_output=True, text=True)
    return [line for line in run.stdout.splitlines() if line.startswith("score")]


def test_forest_scores_do_not_depend_on_cores(sf0001):
    with ThreadPoolExecutor() as pool:
        two, four = pool.map(lambda cores: scores(cores, sf0001), (2, 4))
    assert len(two) > 10 and two == four
