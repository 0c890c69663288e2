"""Tests for checkpoint directories and workspace paths used for intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from curbline.workspace import CHECKPOINT_SETTING, Workspace, materialize, shared_folder


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3


def test_workspace_paths_are_unique_per_run(spark):
    first_path, second_path = (
        Path(Workspace(spark, "run").path("rows")) for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    session = session_without_checkpoint_dir("local[2]")
    checkpoint_dir = shared_folder(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
