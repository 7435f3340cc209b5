from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scarpline.sources.folders import (
    compute_fingerprint,
    list_committed_folders,
    next_version_folder,
    new_scratch_path,
)
from tests.compare import collect_sorted_rows


def test_scratch_path_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert Path(new_scratch_path(spark)).parents[1] == tmp_path


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = Path(new_scratch_path(local_session)).parents[1]
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(checkpoint_dir)
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        new_scratch_path(mock_session_without_checkpoint_dir("yarn"))


def test_table_can_be_overwritten_by_query_that_reads_it(spark, out_dir, stored):
    with pytest.raises(FileNotFoundError, match="No table is stored"):
        stored("numbers")
    spark.range(2).write.parquet(next_version_folder(spark, f"{out_dir}/numbers"))
    stored("numbers").filter(F.col("id") == 1).write.parquet(
        next_version_folder(spark, f"{out_dir}/numbers")
    )
    assert collect_sorted_rows(stored("numbers")) == [(1,)]


def test_failed_write_preserves_previous_version(spark, out_dir, stored):
    table_path = f"{out_dir}/numbers"
    spark.range(2).write.parquet(next_version_folder(spark, table_path))
    failing_df = spark.range(0, 8, 1, 4).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("stopped"))
        .alias("id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        failing_df.write.parquet(next_version_folder(spark, table_path))
    assert collect_sorted_rows(stored("numbers")) == [(0,), (1,)]

    spark.range(5, 6).write.parquet(next_version_folder(spark, table_path))
    assert collect_sorted_rows(
        spark.read.parquet(*list_committed_folders(spark, table_path))
    ) == [(0,), (1,), (5,)]


def test_fingerprint_changes_only_when_data_changes(spark, out_dir):
    spark.range(2).write.parquet(out_dir)
    initial_fingerprint = compute_fingerprint(spark, [out_dir])
    assert compute_fingerprint(spark, [out_dir]) == initial_fingerprint
    spark.range(1).write.mode("append").parquet(out_dir)
    assert compute_fingerprint(spark, [out_dir]) != initial_fingerprint
