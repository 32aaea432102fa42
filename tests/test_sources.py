"""File and JDBC helpers: CSV round trip, stored SQL with bound parameters, predicates and merge text."""

import datetime as dt

from salesmart.sources import files, jdbc
from salesmart.operators import fleet as fleet_ops


def test_fleet_csv_round_trip(spark, tmp_path):
    # Made-up fleet sheet rows for the test.
    header = ",".join(files.FLEET_CSV_COLUMNS)
    rows = ["华南公司,一区,甲营业部,3,1,2,0,7,12,1200000", "华南公司,二区,乙营业部,,2,1,1,5,9,900000",
            "华东公司,一区,丙营业部,1,0,0,2,4,6,800000"]
    path = tmp_path / "fleet.csv"
    path.write_text("\n".join([header, *rows]) + "\n", encoding="utf-8")
    sheet = files.read_fleet_csv(spark, str(path))
    assert sheet.columns == list(files.FLEET_CSV_COLUMNS.values())
    feats = {r.y: r for r in fleet_ops.fleet_features(files.sheet_as_branches(sheet)).collect()}
    assert (feats[1200000].x1, feats[900000].x1, feats[800000].x1) == (2, 0, 0)
    assert feats[900000].x4 == 1


def test_sql_file_binds_window(spark, tmp_path, sf001):
    spark.read.parquet(f"{sf001}/shop_orders.parquet").createOrReplaceTempView("shop_orders")
    q = tmp_path / "q.sql"
    q.write_text("SELECT count(*) AS n FROM shop_orders WHERE settlement_time BETWEEN :start_date AND :end_date")
    got = files.run_sql_file(spark, str(q), {"start_date": dt.datetime(2026, 6, 1),
                                             "end_date": dt.datetime(2026, 7, 1)}).first().n
    want = spark.table("shop_orders").filter("settlement_time BETWEEN '2026-06-01' AND '2026-07-01'").count()
    assert got == want


def test_day_predicates_are_half_open_days():
    p = jdbc.day_predicates("createdAt", [dt.date(2026, 6, 30)], "status IN ('DONE')")
    assert p == ["(createdAt >= '2026-06-30 00:00:00' AND createdAt < '2026-07-01 00:00:00') AND (status IN ('DONE'))"]


def test_upsert_statements():
    my = jdbc.upsert_statement("mysql", "t", "s", ["id", "a", "b"], ["id"])
    assert my.endswith("ON DUPLICATE KEY UPDATE a = VALUES(a), b = VALUES(b)")
    pg = jdbc.upsert_statement("postgresql", "t", "s", ["id", "k", "a"], ["id", "k"])
    assert pg.endswith("ON CONFLICT (id, k) DO UPDATE SET a = EXCLUDED.a")
    assert jdbc.upsert_statement("postgresql", "t", "s", ["id"], ["id"]).endswith("DO NOTHING")


def test_captured_output_lines(spark, tmp_path):
    from salesmart.operators.joblogs import parse_lines

    d = tmp_path / "replica_sync"
    d.mkdir()
    # Made-up job output with a blank line, CRLF line ends and a byte that is not valid UTF-8.
    (d / "7.log").write_bytes(b"[2026-01-01 00:00:01] [replica_sync] [INFO] start\r\n\r\n"
                              b"[2026-01-01 00:00:02] [replica_sync] [ERROR] bad \xff byte\n")
    got = files.read_captured_output(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.run_id, r.job, r.line_no) for r in got][:3] == [(7, "replica_sync", 1), (7, "replica_sync", 2),
                                                              (7, "replica_sync", 3)]
    parsed = parse_lines(files.read_captured_output(spark, str(tmp_path))).orderBy("line_no").collect()
    assert [r.level for r in parsed] == ["INFO", "ERROR"]
    assert "�" in parsed[1].message


def test_a_large_log_is_read_by_several_tasks_and_numbered_right(spark, tmp_path):
    # Made-up job output: lines of many lengths, some blank, some with a carriage return inside.
    lines = [f"{i}\r{'x' * (i * 7 % 90)}" if i % 5 else "" for i in range(4000)]
    for run in (1, 2):
        (tmp_path / "replica_sync").mkdir(exist_ok=True)
        (tmp_path / "replica_sync" / f"{run}.log").write_bytes("\r\n".join(lines[:4000 // run]).encode())
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "9000")
    try:
        read = files.read_captured_output(spark, str(tmp_path))
        found = {run: sorted((r.line_no, r.line) for r in read.collect() if r.run_id == run) for run in (1, 2)}
        assert spark.read.text(f"{tmp_path}/replica_sync/1.log").rdd.getNumPartitions() > 4
    finally:
        spark.conf.set(key, before)
    for run in (1, 2):
        assert found[run] == list(enumerate(lines[:4000 // run], start=1))
