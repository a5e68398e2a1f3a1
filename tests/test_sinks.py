"""Epoch sinks: replays overwrite, snapshots compact, readers see the newest row per key."""

from loomstat.streaming.sinks import compact, epochs, latest_by_key, latest_snapshot, read_log, write_epoch

SCHEMA = "k string, v bigint"


def _write(spark, table, epoch, rows):
    write_epoch(spark.createDataFrame(rows, SCHEMA), table, epoch)


def test_replayed_epoch_replaces_its_first_attempt(spark, tmp_path):
    table = str(tmp_path / "log")
    _write(spark, table, 0, [("a", 1), ("b", 1)])
    _write(spark, table, 1, [("a", 2)])
    _write(spark, table, 1, [("a", 3)])  # the same epoch written again after a failure
    assert epochs(spark, table) == [0, 1]
    assert read_log(spark, table).count() == 3
    assert sorted(map(tuple, latest_by_key(spark, table, ["k"]).collect())) == [("a", 3), ("b", 1)]


def test_snapshots_give_the_same_latest_rows(spark, tmp_path):
    table = str(tmp_path / "log")
    for e in range(5):
        _write(spark, table, e, [("a", e), (f"k{e}", e)])
        if e == 2:
            compact(spark, table, ["k"], 2)
    latest = sorted(map(tuple, latest_by_key(spark, table, ["k"]).collect()))
    assert latest == [("a", 4), ("k0", 0), ("k1", 1), ("k2", 2), ("k3", 3), ("k4", 4)]
    before = sorted(map(tuple, latest_by_key(spark, table, ["k"], before=3).collect()))
    assert before == [("a", 2), ("k0", 0), ("k1", 1), ("k2", 2)]
    assert sorted(map(tuple, latest_by_key(spark, table, ["k"], before=2).collect())) == [("a", 1), ("k0", 0), ("k1", 1)]


def test_snapshot_sink_reads_the_newest_epoch(spark, tmp_path):
    table = str(tmp_path / "snap")
    assert latest_snapshot(spark, table) is None
    _write(spark, table, 0, [("a", 1)])
    _write(spark, table, 3, [("a", 7), ("b", 2)])
    assert sorted(map(tuple, latest_snapshot(spark, table).collect())) == [("a", 7), ("b", 2)]
