"""Incremental loads: batches, restarts and late rows give the batch result."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from util import rows

from billshift.operators.attributes import latest_attribute_version
from billshift.operators.devices import import_nas
from billshift.plans.payments import migrate_payments
from billshift.streaming.attributes import read_latest_attributes, start_attribute_upsert
from billshift.streaming.devices import read_registered_devices, start_device_load
from billshift.streaming.payments import read_loaded_payments, start_payment_load


def _split(table: pa.Table, parts: int) -> list[pa.Table]:
    n = table.num_rows
    step = (n + parts - 1) // parts
    return [table.slice(i, step) for i in range(0, n, step)]


def test_payments_load_survives_restart_and_repeats(spark, sf001, tmp_path):
    pays = pq.read_table(f"{sf001}/pays.parquet")
    chunks = _split(pays, 4)
    src = tmp_path / "ledger"
    src.mkdir()
    # Every chunk's first rows arrive again in the next file, as a redelivery would.
    for i, c in enumerate(chunks[:2]):
        pq.write_table(pa.concat_tables([c, chunks[i - 1].slice(0, 50)]) if i else c, src / f"part-{i}.parquet")
    users = spark.read.parquet(f"{sf001}/users.parquet")
    targets = spark.read.parquet(f"{sf001}/target_users.parquet")
    out, ckpt = str(tmp_path / "payments"), str(tmp_path / "ckpt")
    start_payment_load(spark, str(src), users, targets, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for i in range(2, len(chunks)):
        pq.write_table(pa.concat_tables([chunks[i], chunks[i - 1].slice(0, 50)]), src / f"part-{i}.parquet")
    start_payment_load(spark, str(src), users, targets, out, ckpt, max_files_per_trigger=1).awaitTermination()

    loaded = read_loaded_payments(spark, out)
    assert loaded.count() == loaded.select("ext_id").distinct().count()
    expected = migrate_payments(spark.read.parquet(f"{sf001}/pays.parquet"), users, targets)
    assert rows(loaded) == rows(expected)


def test_attribute_upsert_ignores_late_rows(spark, sf001, tmp_path):
    eav = pq.read_table(f"{sf001}/dopvalues.parquet")
    # Newest rows first, so many later files bring smaller line ids.
    eav = eav.sort_by([("line_id", "descending")])
    src = tmp_path / "attrs"
    src.mkdir()
    chunks = _split(eav, 3)
    pq.write_table(chunks[0], src / "part-0.parquet")
    table, ckpt = str(tmp_path / "latest"), str(tmp_path / "ckpt")
    start_attribute_upsert(spark, str(src), table, ckpt).awaitTermination()
    for i in range(1, len(chunks)):
        pq.write_table(chunks[i], src / f"part-{i}.parquet")
    start_attribute_upsert(spark, str(src), table, ckpt, max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = read_latest_attributes(spark, table)
    want = latest_attribute_version(spark.read.parquet(f"{sf001}/dopvalues.parquet")).select("parent_id", "dopfield_id", "line_id", "field_value")
    assert rows(got) == rows(want)
    # Reads after a snapshot combine it with later batches only; earlier states stay readable.
    assert rows(read_latest_attributes(spark, table, upto=0)) == rows(latest_attribute_version(spark.read.parquet(str(src / "part-0.parquet"))).select("parent_id", "dopfield_id", "line_id", "field_value"))


def test_read_landing_files_keeps_line_order(spark, tmp_path):
    from billshift.sources.landing import read_landing_files

    folder = tmp_path / "files"
    folder.mkdir()
    # Made-up subscriber lines, one with a CR before LF and one with a lone CR inside.
    (folder / "a.tsv").write_bytes(b"x1\tA\r\nx2\tB\nx3\rC\n")
    (folder / "b.tsv").write_bytes(b"".join(f"b{i}\n".encode() for i in range(2000)))
    got = read_landing_files(spark, str(folder), "accounts", group_limit=100).collect()
    a = sorted((r["line_no"], bytes(r["line"])) for r in got if r["file_name"].endswith("a.tsv"))
    assert a == [(1, b"x1\tA\r"), (2, b"x2\tB"), (3, b"x3\rC")]
    b = sorted((r["line_no"], bytes(r["line"])) for r in got if r["file_name"].endswith("b.tsv"))
    assert b == [(i + 1, f"b{i}".encode()) for i in range(2000)]


def test_payments_load_with_bounded_redelivery(spark, sf001, tmp_path):
    pays = pq.read_table(f"{sf001}/pays.parquet")
    src = tmp_path / "ledger"
    src.mkdir()
    pq.write_table(pays, src / "part-0.parquet")
    users = spark.read.parquet(f"{sf001}/users.parquet")
    targets = spark.read.parquet(f"{sf001}/target_users.parquet")
    out, ckpt = str(tmp_path / "payments"), str(tmp_path / "ckpt")
    start_payment_load(spark, str(src), users, targets, out, ckpt, redelivery_delay="400 days").awaitTermination()
    loaded = read_loaded_payments(spark, out)
    expected = migrate_payments(spark.read.parquet(f"{sf001}/pays.parquet"), users, targets)
    assert rows(loaded) == rows(expected)


def test_read_delimited_mixed_encodings(spark, tmp_path):
    from billshift.sources.landing import read_delimited

    folder = tmp_path / "subs"
    folder.mkdir()
    # Made-up subscriber lines: UTF-8, Windows-1251, quoted cells, CRLF, a surplus and a missing cell.
    data = "u1\t\"Іван\"\t10\r\n".encode() + "u2\tПетро\t20\textra\n".encode("cp1251") + b"u3\t'x'\n"
    (folder / "s.tsv").write_bytes(data)
    got = sorted(tuple(r) for r in read_delimited(spark, str(folder), ["login", "fio", "sum"]).select("line_no", "login", "fio", "sum").collect())
    assert got == [(1, "u1", "Іван", "10"), (2, "u2", "Петро", "20"), (3, "u3", "x", None)]


def test_device_load_numbers_on_after_a_restart(spark, base, tmp_path):
    lines = pq.read_table(f"{base}/landing_lines.parquet").sort_by([("file_name", "ascending"), ("line_no", "ascending")])
    src = tmp_path / "landed"
    src.mkdir()
    target, ckpt = str(tmp_path / "devices"), str(tmp_path / "ckpt")
    cuts = _split(lines, 5)
    for i, part in enumerate(cuts[:2]):
        pq.write_table(part, src / f"part-{i}.parquet")
        start_device_load(spark, str(src), target, ckpt).awaitTermination()
    for i, part in enumerate(cuts[2:], 2):
        pq.write_table(part, src / f"part-{i}.parquet")
    start_device_load(spark, str(src), target, ckpt, max_files_per_trigger=3).awaitTermination()
    assert rows(read_registered_devices(spark, target)) == rows(import_nas(spark.read.parquet(f"{base}/landing_lines.parquet")))


def test_devices_already_in_the_target_count(spark):
    # Made-up device lines; two other devices of the first address are registered already.
    text = ["a\t10.0.0.1\t\tid-a\tone", "b\t10.0.0.1\t\tid-b\ttwo", "a\t10.0.0.1\t\tid-a\tone", "c\t\t\tid-c\t", "d\t10.0.0.2\t\tid-d\t"]
    landing = spark.createDataFrame([("f", i, "nas", bytearray(t.encode())) for i, t in enumerate(text, 1)], "file_name string, line_no long, kind string, line binary")
    known = spark.createDataFrame([("x", "10.0.0.1", "", "id-x", ""), ("y", "10.0.0.1", "", "NAS_2", ""), ("z", "0.0.0.0", "", "id-z", "")], "nas_name string, nas_ip string, mac string, nas_identifier string, nas_describe string")
    added = import_nas(landing, known)
    assert {(r.line_no, r.nas_identifier) for r in added.collect()} == {(1, "NAS_3"), (2, "NAS_4"), (4, "NAS_2"), (5, "id-d")}
    assert import_nas(landing, known.union(added.select(known.columns))).count() == 0
