"""Where intermediate tables go."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from shelfspark.session import checkpoint_dir


def cluster(scheme: str, local: bool) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri.return_value.getScheme.return_value = scheme
    spark.sparkContext._jsc.isLocal.return_value = local
    return spark


def test_a_cluster_on_local_disks_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster("file", local=False))
    assert checkpoint_dir(cluster("hdfs", local=False)) and checkpoint_dir(cluster("file", local=True))
