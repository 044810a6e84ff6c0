from types import SimpleNamespace

import pytest

from loadledger import scratch


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession, since a real session's master cannot be changed."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///checkpoints")

    assert scratch.get_scratch_root(session) == "hdfs:///checkpoints"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///checkpoints"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(make_stub_session(master))


def test_local_session_reuses_scratch_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]")

    assert scratch.get_scratch_root(session) == scratch.get_scratch_root(session)
