from hearthmart.sources.tables import create_df_from_tuples
from hearthmart.streaming import sinks
from tests.helpers import rows

SCHEMA = "key string, total long"


def test_snapshots_retain_all_keys_and_reads_skip_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SNAPSHOT_BATCHES", 2)
    schema = create_df_from_tuples(spark, [], SCHEMA).schema
    table = sinks.UpsertTable(spark, str(tmp_path), ["key"], schema)
    batches = [
        [("quiet", 1), (None, 1)],
        [("busy", 1)],
        [("busy", 2)],
        [],
        [("busy", 4)],
    ]
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.put(create_df_from_tuples(spark, batches[batch_id], SCHEMA), batch_id)

    assert rows(table.current()) == [(None, 1), ("busy", 4), ("quiet", 1)]
    assert rows(table.current(before_batch=4)) == [(None, 1), ("busy", 2), ("quiet", 1)]
    assert rows(table.current(before_batch=1)) == [(None, 1), ("quiet", 1)]
    assert {path.split("/")[-2] for path in table.current().inputFiles()} == {"4"}
