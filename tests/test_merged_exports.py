"""Every mapped field of the MikBill and LANBilling extracts against a row-by-row version over the snapshot tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from billshift.plans.common import table
from billshift.sources.vendors.joined import MIKBILL_STATE_TABLES, extract_mikbill, mikbill_tables
from billshift.sources.vendors.packed import DEFAULT_GROUP_PRIORITY, DEFAULT_LANBILLING_PASSWORD, extract_lanbilling, lanbilling_tables


def read(base: str, name: str) -> list[dict]:
    found = duckdb.execute(f"SELECT * FROM read_parquet('{base}/{name}.parquet')")
    columns = [c[0] for c in found.description]
    return [dict(zip(columns, row)) for row in found.fetchall()]


def grouped(rows: list[dict], key: str) -> dict:
    out = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            out[row[key]].append(row)
    return out


def indexed(rows: list[dict], key: str) -> dict:
    return {row[key]: row for row in rows if row[key] is not None}


def least(rows: list[dict], *columns: str) -> dict:
    """The row with the lowest values in these columns, NULLs first; no row gives NULLs."""
    return min(rows, key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in columns], default=defaultdict(lambda: None))


def text(value) -> str | None:
    return None if value is None else str(value)


def compare(spark_rows, expected: list[dict]) -> None:
    """Same rows in every expected field, record keys aside (repeated logins are numbered in some order)."""
    kept = []
    for row in expected:
        login = re.sub(r"\s", "", row["login"] or "")
        if login not in ("", "0"):
            kept.append({**row, "login": login})
    names = sorted(kept[0])
    got = spark_rows.select(*[F.col(f"`{n}`").cast("string").alias(f"c{i}") for i, n in enumerate(names)])
    rows = [tuple(r) for r in got.collect()]
    for i, name in enumerate(names):
        assert Counter(r[i] for r in rows) == Counter(text(r[name]) for r in kept), name
    assert Counter(rows) == Counter(tuple(text(r[n]) for n in names) for r in kept)
    keys = [r[0] for r in spark_rows.select("record_key").collect()]
    assert len(set(keys)) == len(keys) == len(kept)


def test_mikbill(spark, base):
    lookups = grouped(read(base, "mikbill_lookups"), "source_table")
    packets = indexed(lookups["packets"], "gid")
    houses, districts = (indexed(lookups[name], key) for name, key in (("lanes_houses", "houseid"), ("lanes_neighborhoods", "neighborhoodid")))
    speeds, addresses = grouped(lookups["inetspeedlist"], "username"), grouped(lookups["usersadress"], "user")
    expected = []
    for u in read(base, "mikbill_users"):
        packet, house = packets.get(u["gid"], {}), houses.get(u["houseid"], {})
        address = least(addresses[u["user"]], "lane", "house", "porches", "floors") if u["user"] in addresses else {}
        speed = max((r["user_speed_in"] for r in speeds.get(u["user"], []) if r["user_speed_in"] is not None), default=0)
        disabled = {"usersblok": 4, "usersfreeze": 3}.get(u["state_table"], 0)
        expected.append(
            {
                "login": u["user"],
                "password": u["password"],
                "1.EXPIRE": u["expired"],
                "1.CREDIT": u["credit"],
                "1.REGISTRATION": u["add_date"],
                "1.REDUCTION": u["fixed_cost"],
                "1.DELETED": int(u["state_table"] == "usersdel"),
                "1.DISABLE": disabled,
                "4.DISABLE": disabled,
                "3.ADDRESS_FLAT": u["app"],
                "3.ADDRESS_STREET": address.get("lane") or u["address"],
                "3.ADDRESS_BUILD": address.get("house") or house.get("house"),
                "3.ENTRANCE": address.get("porches"),
                "3.FLOOR": address.get("floors"),
                "3._DISTRICT": districts.get(house.get("neighborhoodid"), {}).get("neighborhoodname"),
                "3.COMMENTS": u["prim"],
                "3.CONTRACT_ID": u["numdogovor"],
                "3.EMAIL": u["email"],
                "3.FIO": u["fio"],
                "3.PASPORT_GRANT": u["passportserie"],
                "3.PHONE": u["phone"],
                "3._CEL_PHONE": u["sms_tel"],
                "3._MOB_TEL": u["mob_tel"],
                "4.IP": u["framed_ip"] if u["real_ip"] == 1 else u["local_ip"],
                "4.NETMASK": u["framed_mask"],
                "4.CID": u["local_mac"],
                "4.TP_NUM": u["gid"],
                "4.TP_NAME": packet.get("packet"),
                "4.MONTH_FEE": packet.get("fixed_cost"),
                "4.USER_CREDIT_LIMIT": packet.get("do_fixed_credit_summa"),
                "4.SPEED": speed / 1024 if speed > 0 else None,
                "5.SUM": u["deposit"],
            }
        )
    tables = mikbill_tables(table(spark, base, "mikbill_users"), table(spark, base, "mikbill_lookups"))
    compare(extract_mikbill(tables, tuple(MIKBILL_STATE_TABLES)), expected)


def test_lanbilling(spark, base):
    records = grouped(read(base, "lanbilling_records"), "source_table")
    accounts = indexed(read(base, "lanbilling_accounts"), "uid")
    names = {name: indexed(records[name], name.split("_")[1]) for name in ("address_city", "address_street", "address_building", "address_flat")}
    by_uid = {name: grouped(records[name], "uid") for name in ("agreements", "usergroups_staff", "accounts_addr")}
    by_service = {name: grouped(records[name], "vg_id") for name in ("vgroups_addr", "staff", "ports")}
    tariffs, groups = (indexed(records[name], key) for name, key in (("tarifs", "tar_id"), ("usergroups", "group_id")))
    vlans, options = indexed(records["vlans"], "vlan_id"), grouped(records["devices_options"], "device_id")

    def address(rows: list[dict]) -> dict:
        a = least(rows, "city", "street", "building", "flat", "address")
        of = lambda table, column="name": names[f"address_{table}"].get(a[table], {}).get(column)
        return {"FULL": a["address"], "CITY": of("city"), "STREET": of("street"), "BUILD": of("building"), "ZIP": of("building", "idx"), "FLAT": of("flat")}

    def ip(value: bytes | None) -> str | None:
        return None if value is None else ".".join(map(str, value[-4:]))

    expected = []
    for v in read(base, "lanbilling_vgroups"):
        if v["archive"] or v["uid"] not in accounts:
            continue
        u = accounts[v["uid"]]
        company = u["type"] == 1
        agreement = least(by_uid["agreements"][v["uid"]], "number", "code", "date", "credit", "balance")
        own, service = address(by_uid["accounts_addr"][v["uid"]]), address(by_service["vgroups_addr"][v["vg_id"]])
        chosen = service if company else {k: x or "" for k, x in own.items()}
        members = {r["group_id"] or 0 for r in by_uid["usergroups_staff"][v["uid"]]}
        primary = next((g for g in DEFAULT_GROUP_PRIORITY if g in members), None)
        net = least([r for r in by_service["staff"][v["vg_id"]] if r["archive"] == 0], "segment", "mask")
        port = least(by_service["ports"][v["vg_id"]], "device_id", "vlan_id", "name", "comment")
        option = lambda name: max((r["value"] for r in options.get(port["device_id"], []) if r["name"] == name and r["value"] is not None), default=None)
        vlan = vlans.get(port["vlan_id"], {})
        date = agreement["date"] if agreement["date"] is not None else "0000-00-00"
        comment = v["descr"] if company else u["descr"]
        expected.append(
            {
                "login": v["login"] if company else (u["login"] or "").lower(),
                "password": v["pass"] if company else DEFAULT_LANBILLING_PASSWORD if u["pass"] is None else u["pass"],
                "1.REGISTRATION": date,
                "1.CREDIT": agreement["credit"],
                "1.GID": primary,
                "1.GID_NAME": groups.get(primary, {}).get("name"),
                "1.UID": "" if company else v["uid"],
                "1.COMPANY_NAME": (u["name"] if company else ""),
                "1.COMPANY_CITY": own["CITY"] or "",
                "1.COMPANY_ZIP": own["ZIP"] or "",
                **{f"3.{k}" if k in ("ZIP", "CITY") else f"3.ADDRESS_{k}": x for k, x in chosen.items()},
                "3.COMMENTS": None if comment is None else comment.replace("\n", ""),
                "3.CONTRACT_ID": "0" if agreement["number"] is None else agreement["number"],
                "3._CODE": agreement["code"] or "",
                "3.FIO": u["name"],
                "3.EMAIL": u["email"],
                "3._GIDS": ",".join(map(str, sorted(members))) or "0",
                "3.TAX_NUMBER": u["inn"] or "",
                "4.IP": ip(net["segment"]),
                "4.NETMASK": ip(net["mask"]),
                "4.TP_NAME": tariffs.get(v["tar_id"], {}).get("descr"),
                "4.PORT": port["name"],
                "4.NAS_NAME": port["device_id"],
                "4.NAS_MAC": option("Agent-Remote-Id"),
                "4.NAS_IP": option("IP"),
                "4.NAS_MNG_PASSWORD": option("Community"),
                "4.SERVER_VLAN": 1 if vlan.get("outer_vlan") is None else vlan["outer_vlan"],
                "4.VLAN": 1 if vlan.get("inner_vlan") is None else vlan["inner_vlan"],
                "4.LOGIN": v["login"],
                "5.SUM": agreement["balance"],
            }
        )
    tables = lanbilling_tables(*(table(spark, base, f"lanbilling_{name}") for name in ("accounts", "vgroups", "records")))
    compare(extract_lanbilling(tables), expected)
