import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from basketry import schemas
from basketry.streaming import customer_state as cs
from basketry.streaming import exports as ex


def _export(spark, folder, name, rows):
    df = spark.createDataFrame(rows, schemas.ORDER_LINES)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _line(oid, cust, day, qty, price, exported):
    return (oid, cust, dt.date.fromisoformat(day), "P1", "Books", qty, price, "N",
            dt.datetime.fromisoformat(exported))


def test_dedup_and_daily_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "exports")
    os.makedirs(src)
    paths = ex.job_paths(os.path.join(root, "out"))
    daily_path = paths["daily"]
    day1 = [_line(1, "A", "2024-01-01", 2, 5.0, "2024-01-02 01:00:00"),
            _line(1, "A", "2024-01-01", 2, 5.0, "2024-01-02 01:00:00"),   # exact copy
            _line(2, "B", "2024-01-01", -1, 5.0, "2024-01-02 01:00:00")]  # a return
    _export(spark, src, "e1", day1)
    ex.run_daily_revenue(spark, os.path.join(src, "*"), paths["lines"], daily_path, paths["checkpoint"])
    first = ex.read_daily_table(spark, daily_path).collect()
    assert [(r.gross_revenue, r.lines, r.orders) for r in first] == [(10.0, 1, 1)]
    # Stop, then a later export with a re-sent copy and a line 200 days late.
    day2 = [_line(1, "A", "2024-01-01", 2, 5.0, "2024-07-20 01:00:00"),
            _line(3, "C", "2024-01-01", 1, 4.0, "2024-07-20 01:00:00"),
            _line(4, "C", "2024-07-19", 1, 1.0, "2024-07-20 01:00:00")]
    _export(spark, src, "e2", day2)
    ex.run_daily_revenue(spark, os.path.join(src, "*"), paths["lines"], daily_path, paths["checkpoint"])
    # A rerun with nothing new changes nothing.
    ex.run_daily_revenue(spark, os.path.join(src, "*"), paths["lines"], daily_path, paths["checkpoint"])
    daily = {r.order_date.isoformat(): (r.gross_revenue, r.lines, r.orders)
             for r in ex.read_daily_table(spark, daily_path).collect()}
    assert daily == {"2024-01-01": (14.0, 2, 2), "2024-07-19": (1.0, 1, 1)}
    lines = ex.read_line_table(spark, paths["lines"])
    assert lines.count() == 4
    first_seen = lines.filter(F.col("order_id") == 1).first().first_exported_at
    assert first_seen == dt.datetime(2024, 1, 2, 1, 0)


def test_state_merge_is_idempotent_and_order_free(spark):
    rows = [_line(1, "A", "2024-01-01", 2, 5.0, "2024-01-02 01:00:00"),
            _line(1, "A", "2024-01-01", 2, 5.0, "2024-03-02 01:00:00"),   # re-sent two months later
            _line(2, "A", "2024-02-01", -1, 5.0, "2024-02-02 01:00:00"),
            _line(3, "B", "2024-02-01", 1, None, "2024-02-02 01:00:00")]
    raw = spark.createDataFrame(rows, schemas.ORDER_LINES)
    batches = {m: raw.filter(F.month("exported_at") == m) for m in (1, 2, 3)}

    def run(order):
        store = cs.CustomerStateStore(spark, tempfile.mkdtemp(prefix="state-order-"))
        for m in order:
            store.merge(batches[m], [str(m)])
        return sorted(map(tuple, store.customers().select(*cs.STATE_COLUMNS).collect()))

    forward = run([1, 2, 3])
    assert forward == run([3, 1, 2]) == run([1, 2, 2, 3, 1])
    state = {r[0]: r for r in forward}
    assert state["A"][3] == 1 and state["A"][4] == 10.0 and state["A"][5] == 1
    assert state["A"][6] == dt.datetime(2024, 3, 2, 1, 0)
    assert state["B"][3] == 1 and state["B"][4] == 0.0


def test_state_takes_every_export_once(spark):
    nights = ["2024-01-02 01:00:00", "2024-01-03 01:00:00", "2024-02-20 01:00:00"]  # all in one quarter
    raw = spark.createDataFrame([_line(i, "A", "2024-01-01", 1, 1.0, nights[i % 3]) for i in range(6)], schemas.ORDER_LINES)
    root = tempfile.mkdtemp(prefix="state-test-")
    first = cs.merge_exports(spark, raw.filter(F.month("exported_at") == 1), root).collect()
    assert first[0].orders == 4
    final = cs.merge_exports(spark, raw, root).collect()
    assert final == cs.merge_exports(spark, raw, root).collect() and final[0].orders == 6
    assert len(cs.CustomerStateStore(spark, root).merged_batches()) == 3


def test_an_earlier_copy_in_a_later_batch_sets_the_first_export(spark, tmp_path):
    os.makedirs(tmp_path / "exports")
    paths = ex.job_paths(str(tmp_path / "out"))
    for name, day in (("e1", "2024-01-09"), ("e2", "2024-01-02"), ("e3", "2024-01-05")):
        _export(spark, str(tmp_path / "exports"), name, [_line(1, "A", "2024-01-01", 2, None, f"{day} 01:00:00")])
        ex.run_line_dedup(spark, str(tmp_path / "exports" / "*"), paths["lines"], paths["checkpoint"])
    found = ex.read_line_table(spark, paths["lines"]).collect()
    assert [r.first_exported_at for r in found] == [dt.datetime(2024, 1, 2, 1, 0)]
