"""Tests for the shared working directory and the requirements for running on a cluster."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import upper

from tests.support import collect_column, read_tree, write_tree
from wakeline import storage
from wakeline.session import (
    checkpoint,
    materialize,
    get_shared_dir,
    temporary_work,
    new_temp_path,
)
from wakeline.sources.unpacking import MemberReader


def test_shared_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    session.sparkContext = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: f"{tmp_path}/own"
    )
    assert get_shared_dir(session) == f"file:{tmp_path}"


def test_shared_dir_has_no_local_fallback_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


@pytest.mark.parametrize("store", [materialize, checkpoint])
def test_materialized_result_is_unaffected_by_source_changes(spark, tmp_path, store):
    write_tree(tmp_path, {"a.txt": "first"})
    materialized_df = store(
        spark.read.text(str(tmp_path)).select(upper("value").alias("text"))
    )
    write_tree(tmp_path, {"a.txt": "later"})
    assert collect_column(materialized_df, "text") == ["FIRST"]


def test_temporary_work_cleans_up_on_exit(spark):
    outer_path = new_temp_path(spark, "lasting")
    storage.write_json(outer_path, 1)
    with temporary_work(spark):
        inner_path = new_temp_path(spark, "passing")
        storage.write_json(inner_path, 2)
    assert [storage.read_json(path) for path in (outer_path, inner_path)] == [1, None]


def test_failed_write_preserves_existing_file(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        storage.write_file(
            str(write_tree(tmp_path, {"a.csv": "whole"}) / "a.csv"), failing_chunks()
        )
    assert read_tree(tmp_path, hidden=True) == {"a.csv": "whole"}


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['wakeline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(MemberReader()),
        check=True,
    )
