"""Operators on workers that have no installed copy of the package."""

import os
import subprocess
import sys

SCRIPT = '''
import sys
root = sys.argv[1]
sys.path.insert(0, root)
from fleetscope.llm.anchor_simhash import group_near_duplicates
from fleetscope.llm.max_sketches import rank_documents
from fleetscope.llm.packing import place_pieces, tokenized_pieces
from fleetscope.session import build_session

spark = build_session("bare-workers", master="local[2]", conf={"spark.sql.shuffle.partitions": "2"})

def installed(batches):
    for batch in batches:
        try:
            import fleetscope
        except ImportError:
            continue
        yield batch

assert spark.range(1).mapInPandas(installed, "id long").count() == 0, "workers can import the package"
docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "x y z" + " " * 400_000)], "doc_id long, text string")
assert group_near_duplicates(docs).where("component_id = 1").count() == 2
assert rank_documents(docs, docs.selectExpr("doc_id AS item_id", "text")).count() == 5
assert place_pieces(tokenized_pieces(docs, sys.argv[2])).count() > 300
'''


def test_tasks_carry_their_code(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if os.path.abspath(p or ".") != root)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Submitted variables of this process's own Spark would join the two.
    own = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "PYTHONPATH"))}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, root, tokenizer], cwd=tmp_path, env=own | {"PYTHONPATH": path},
        capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-3000:]
