from types import SimpleNamespace

import pytest

from hearthmart.sources import folders
from hearthmart.sources.delivered_table import MergeOnReadTable
from hearthmart.sources.outputs import JobOutput
from hearthmart.workspace import new_run_folder, get_shared_folder
from tests.helpers import read_csv_folder, rows

UPSERT_BATCHES = {
    1: [(2, "b1", 10), (3, "late copy", 12), (3, "early copy", 11)],
    2: [(2, None, 1), (4, "d2", 2)],
}
EXPECTED_MERGED_ROWS = [(1, "a", None), (2, None, 2), (3, "late copy", 1), (4, "d2", 2)]


def create_initial_table(spark, table_dir) -> MergeOnReadTable:
    table = MergeOnReadTable(spark, str(table_dir), key="id")
    table.start(spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"))
    return table


def deliver(spark, table: MergeOnReadTable, delivery_no: int) -> None:
    updates_df = spark.createDataFrame(
        UPSERT_BATCHES[delivery_no], "id long, name string, line long"
    )
    rejected_df = spark.createDataFrame([(f"bad {delivery_no}",)], ["raw"])
    table.merge(delivery_no, ["a.csv"], updates_df, "line", rejected_df)


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1)])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    table = create_initial_table(spark, tmp_path)
    for delivery_no in order:
        deliver(spark, table, delivery_no)
    assert rows(table.read()) == EXPECTED_MERGED_ROWS
    assert table.files_done() == {(1, "a.csv"), (2, "a.csv")}
    assert rows(table.read_rejected(1)) == [("bad 1",)]


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise ConnectionError("stopped")

    table = create_initial_table(spark, tmp_path)
    deliver(spark, table, 1)
    rows_before = rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders, "write_text", fail_write)
        deliver(spark, table, 2)

    resumed = create_initial_table(spark, tmp_path)
    assert (resumed.files_done(), rows(resumed.read())) == ({(1, "a.csv")}, rows_before)
    deliver(spark, resumed, 2)
    assert rows(resumed.read()) == EXPECTED_MERGED_ROWS


def test_write_once_ignores_failed_attempt(spark, tmp_path):
    attempts = []

    def flaky_write(path):
        attempts.append(path)
        if len(attempts) == 1:
            raise ConnectionError("stopped")

    with pytest.raises(ConnectionError):
        folders.write_once(spark, str(tmp_path), flaky_write)
    paths = {folders.write_once(spark, str(tmp_path), flaky_write) for _ in range(2)}
    assert len(set(attempts)) == len(attempts) == 2
    assert paths == {attempts[1]}


def test_outputs_are_never_overwritten(spark, tmp_path):
    with JobOutput(spark, "job", str(tmp_path)) as output:
        output.report("scores", [{"rmse": 0.5}])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"), output:
        output.report("scores", [{"rmse": 9.0}])
    assert read_csv_folder(tmp_path / "reports/scores").rmse.tolist() == [0.5]

    folders.write_text(spark, f"{tmp_path}/note", "first é")
    with pytest.raises(FileExistsError):
        folders.write_text(spark, f"{tmp_path}/note", "second")
    assert folders.read_text(spark, f"{tmp_path}/note") == "first é"


def make_fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a fake cluster session whose SparkContext has no checkpoint directory yet."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session("hdfs:///shared/")
    first_dir = new_run_folder(session, "job")
    second_dir = new_run_folder(session, "job")
    assert first_dir.startswith("hdfs:///shared/job-") and first_dir != second_dir
    assert set(session.sparkContext.chosen) == {"hdfs:///shared/"}


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session(None))
