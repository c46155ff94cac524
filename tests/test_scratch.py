from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from rowtide import files
from rowtide.scratch import materialize, shared_folder, temporary_steps, write_and_read
from rowtide.session import run_concurrently


def get_input_folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert get_input_folder(materialized_df).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_temporary_steps_deletes_only_data_materialized_inside_context(spark):
    before_dir = get_input_folder(materialize(spark.range(1)))
    with temporary_steps(spark):
        temp_dir = get_input_folder(materialize(spark.range(1)))
        assert temp_dir.exists()
    after_dir = get_input_folder(materialize(spark.range(1)))
    assert (before_dir.exists(), temp_dir.exists(), after_dir.exists()) == (
        True,
        False,
        True,
    )


def test_existing_folders_and_files_are_never_overwritten(spark, tmp_path):
    existing_file = tmp_path / "kept.txt"
    files.create_text_file_atomically(spark, str(existing_file), "größer")
    with pytest.raises(FileExistsError):
        files.create_text_file_atomically(spark, str(existing_file), "other")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_and_read(spark.range(1), str(tmp_path))
    files.OwnedPaths(spark).remove_if_own(str(existing_file))
    assert files.read_text(spark, str(existing_file)) == "größer"
    assert files.list_file_names(spark, str(tmp_path)) == ["kept.txt"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    assert run_concurrently(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
