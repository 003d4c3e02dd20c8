from pathlib import Path
from types import SimpleNamespace

import pytest

from rowsteward.errors import RowstewardError
from rowsteward.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    checkpoint_partitions,
    scratch_root,
)


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    assert (
        scratch_root(make_fake_session(master, {CHECKPOINT_SETTING: "/shared"}))
        == "/shared"
    )
    with pytest.raises(RowstewardError, match=CHECKPOINT_SETTING):
        scratch_root(make_fake_session(master, {}))


def test_local_session_gets_default_scratch_dir():
    assert Path(scratch_root(make_fake_session("local[2]", {}))).is_dir()


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )
    assert (
        b"ReliableCheckpointRDD"
        in checkpoint_partitions(spark.range(5)).rdd.toDebugString()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
