"""The order snapshot: stopped writes, untouched months and unusual shop codes."""

import pytest

from orderlens.sources import snapshot
from tests.orders import frame, order


def months(spark, *days, total="1.00", updated=None, shop="A/1 é"):
    return frame(spark, [order(shop, int(day.replace("-", "")), 1, f"{day} 10:00:00", total=total, updated=f"{updated or day} 12:00:00") for day in days])


def totals(orders):
    return {r.id: str(r.total_price) for r in orders.collect()}


def test_stopped_writes_change_nothing(spark, scratch_dir, monkeypatch):
    before = totals(snapshot.snapshot_orders(months(spark, "2021-01-05", "2021-02-05"), scratch_dir))
    newer = months(spark, "2021-02-05", "2021-03-05", total="2.00", updated="2022-01-01")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(snapshot, "commit_manifest", stop)
        with pytest.raises(KeyboardInterrupt):
            snapshot.upsert_order_snapshot(newer, scratch_dir)
    assert totals(snapshot.read_snapshot(spark, scratch_dir)) == before
    assert totals(snapshot.upsert_order_snapshot(newer, scratch_dir)) == {20210105: "1.00", 20210205: "2.00", 20210305: "2.00"}


def test_only_touched_months_are_written(spark, scratch_dir):
    snapshot.snapshot_orders(months(spark, "2021-01-05", "2021-02-05", "2021-02-06", "2021-03-05"), scratch_dir)
    first = snapshot.read_manifest(spark, scratch_dir)
    snapshot.upsert_order_snapshot(months(spark, "2021-02-05", "2021-03-09", total="2.00", updated="2022-01-01"), scratch_dir)
    second = snapshot.read_manifest(spark, scratch_dir)
    january, february, march = (("A/1 é", f"2021-0{n}") for n in (1, 2, 3))
    assert second[january] == first[january]
    assert not set(second[february]) & set(first[february])
    assert len(second[march]) == 2 and second[march][0] == first[march][0]
    assert len(totals(snapshot.read_snapshot(spark, scratch_dir))) == 5


def test_replays_and_older_versions_write_nothing(spark, scratch_dir):
    newest = months(spark, "2021-01-05", total="3.00", updated="2022-01-01")
    snapshot.upsert_order_snapshot(newest, scratch_dir)
    manifest = snapshot.read_manifest(spark, scratch_dir)
    for batch in (newest, months(spark, "2021-01-05"), newest.limit(0)):
        assert totals(snapshot.upsert_order_snapshot(batch, scratch_dir)) == {20210105: "3.00"}
    assert snapshot.read_manifest(spark, scratch_dir) == manifest


def test_orders_can_move_to_another_month(spark, scratch_dir):
    snapshot.upsert_order_snapshot(frame(spark, [order("A", 1, 1, "2021-01-05 10:00:00")]), scratch_dir)
    moved = frame(spark, [order("A", 1, 1, None, updated="2021-05-05 10:00:00"), order("A", 2, 1, None, updated="2021-05-05 10:00:00")])
    assert sorted((r.id, r.created_at) for r in snapshot.upsert_order_snapshot(moved, scratch_dir).collect()) == [(1, None), (2, None)]


def test_many_additions_to_a_month_are_merged(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(snapshot, "MOST_FOLDERS", 2)
    for day in range(1, 5):
        snapshot.upsert_order_snapshot(months(spark, f"2021-01-0{day}"), scratch_dir)
    assert len(snapshot.read_manifest(spark, scratch_dir)["A/1 é", "2021-01"]) <= 2
    assert snapshot.read_snapshot(spark, scratch_dir).count() == 4
