"""Plain-Python versions of the file and attribute jobs, row by row, for comparison.

They read the same Parquet tables with pyarrow and follow the stated rules
directly, with no Spark; tests compare the Spark jobs against them.
"""

from __future__ import annotations

import decimal
import re

import pyarrow.parquet as pq


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def decode(b: bytes) -> tuple[str, str]:
    try:
        return "utf-8", b.decode("utf-8")
    except UnicodeDecodeError:
        return "windows-1251", b.decode("cp1251", errors="replace")


def strip_cr(t: str) -> str:
    return t[:-1] if t.endswith("\r") else t


def lines(base: str, kind: str, auto: bool = False) -> list[tuple[str, int, str]]:
    out = []
    for r in load(base, "landing_lines"):
        if r["kind"] != kind:
            continue
        text = decode(r["line"])[1] if auto else r["line"].decode("utf-8")
        out.append((r["file_name"], r["line_no"], strip_cr(text)))
    return sorted(out)


def repair_encoding(base: str):
    out = []
    for r in load(base, "landing_lines"):
        enc, text = decode(r["line"])
        out.append((r["file_name"], r["line_no"], r["kind"], enc, strip_cr(text)))
    return out


LAYOUT = ["contract_id", "fio", "login", "password", "street", "ip", "comments", "sum", "tp", "phone", "registration", "nas_port"]


def cut_quotes(c):
    if c is None:
        return None
    c = re.sub(r"^['\"]", "", c)
    return re.sub(r"['\"]$", "", c)


def account_cells(base: str):
    rows = []
    for f, n, t in lines(base, "accounts", auto=True):
        cells = t.split("\t")
        rec = {"file_name": f, "line_no": n}
        for i, name in enumerate(LAYOUT):
            rec[name] = cut_quotes(cells[i]) if i < len(cells) else None
        rows.append(rec)
    return rows


def to_decimal(s):
    if s is None:
        return None
    s = s.replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return decimal.Decimal(s).quantize(decimal.Decimal("0.000001"))


def int_to_ip(v):
    if v is None or v < -(2**31) or v > 2**32 - 1:
        return None
    v %= 2**32
    return ".".join(str((v >> s) & 255) for s in (24, 16, 8, 0))


QUAD = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"


def file_account_records(base: str):
    cells = account_cells(base)
    numbers, seen = {}, 0
    for r in cells:
        if r["tp"] is not None and r["tp"] not in numbers:
            seen += 10
            numbers[r["tp"]] = seen
    out = {}
    for r in cells:
        d = {}
        for k in LAYOUT:
            v = r[k]
            if v is not None:
                m = re.fullmatch(r"([0-9]{2})([.-])([0-9]{2})\2([0-9]{4})", v)
                if m:
                    v = f"{m.group(4)}-{m.group(3)}-{m.group(1)}"
            d[k] = v
        login = re.sub(r"\s", "", d["login"]) if d["login"] is not None else None
        if login in (None, "", "0"):
            continue
        ip, netmask = d["ip"], None
        if ip is not None:
            m = re.search(rf"({QUAD})/([0-9]+)", ip)
            if m:
                ip = m.group(1)
                n = int(m.group(2))
                netmask = int_to_ip(2**32 - 2 ** (32 - n)) if 0 <= n <= 32 else None
            else:
                m = re.search(QUAD, ip)
                ip = m.group(0) if m else None
        phone, cel = d["phone"], None
        if phone is not None:
            m = re.search(r"_(.+)$", phone)
            if m:
                cel = m.group(1)
                phone = phone[: m.start()]
            phone = phone.replace(",", "")
        nas = d["nas_port"]
        nas_ip = port = None
        if nas is not None and "#" in nas:
            parts = nas.split("#")
            nas_ip, port = parts[0], parts[1]
        out[login] = (
            login,
            d["password"],
            d["contract_id"].replace("-", "") if d["contract_id"] is not None else None,
            d["fio"],
            d["street"],
            ip,
            netmask,
            d["comments"],
            to_decimal(d["sum"]),
            d["tp"],
            numbers.get(d["tp"]) if d["tp"] is not None else None,
            phone,
            cel,
            d["registration"],
            d["nas_port"],
            nas_ip,
            port,
        )
    return list(out.values())


def legacy_date(v):
    if v is None:
        return None
    m = re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", v)
    if m:
        return f"{m.group(3)}-{m.group(2)}-{m.group(1)}"
    m = re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{2})", v)
    if m:
        century = "19" if int(m.group(3)) > 30 else "20"
        return f"{century}{m.group(3)}-{m.group(2)}-{m.group(1)}"
    return v


def export_date(v):
    if v is None or v in ("", "0"):
        return None
    m = re.match(r"([0-9]{4}-[0-9]{2}-[0-9]{2})", v)
    if m:
        return m.group(1)
    m = re.match(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", v)
    if m:
        return f"{m.group(3)}-{int(m.group(2)):02d}-{int(m.group(1)):02d}"
    return v


def export_money(v):
    if v is None or v in ("", "0") or not re.search(r"[0-9]", v):
        return None
    v = v.replace("NULL", "")
    return None if v in ("", "0") else v


def normalize_mac(v):
    if v is None or v in ("", "0"):
        return "00:00:00:00:00:00"
    h = "[0-9A-Fa-f]"
    m = re.search(f"({h}{{4}})\\.({h}{{4}})\\.({h}{{4}})", v)
    if m:
        d = "".join(m.groups())
        return ":".join(d[i : i + 2] for i in range(0, 12, 2))
    if re.fullmatch(f"{h}{{10}}", v):
        return "00:" + ":".join(v[i : i + 2] for i in range(0, 10, 2))
    m = re.search(f"{h}{{12}}", v)
    if m:
        d = m.group(0)
        return ":".join(d[i : i + 2] for i in range(0, 12, 2))
    return v.replace(".", ":").replace("-", ":")


def import_nas(base: str):
    seen, per_ip, out = set(), {}, []
    for f, n, t in lines(base, "nas"):
        if t == "":
            continue
        cells = t.split("\t")
        vals = [cells[i] if i < len(cells) else "" for i in range(5)]
        if vals[2] not in ("", "0"):
            vals[2] = normalize_mac(vals[2])
        key = tuple(vals)
        if key in seen:
            continue
        seen.add(key)
        ip = vals[1] or "0.0.0.0"
        k = per_ip.get(ip, 0)
        if k > 0:
            vals[3] = f"NAS_{k + 1}"
        per_ip[ip] = k + 1
        out.append((f, n, *vals))
    return out


def import_cards(base: str, load_time):
    out = []
    for f, n, t in lines(base, "cards"):
        if n == 1 or t == "":
            continue
        c = t.split(",")
        c += [""] * (8 - len(c))
        m = re.search(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", c[5])
        expire = f"{m.group(3)}-{m.group(2)}-{m.group(1)}" if m else "0000-00-00"
        s = c[3] if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", c[3]) else None
        out.append((f, n, c[0], "", 1, expire, decimal.Decimal(s).quantize(decimal.Decimal("0.000001")) if s else None, c[2], load_time, 1 if len(c[7].encode()) > 6 else 0))
    return out


def sync_deposits(base: str):
    latest = {}
    for f, n, t in lines(base, "deposits"):
        c = t.split("\t")
        login = re.sub(r"\s", "", c[0])
        if not login:
            continue
        latest[login] = to_decimal(c[1] if len(c) > 1 else None)
    uid_of = {u["id"]: u["uid"] for u in load(base, "target_users")}
    new_by_uid = {uid_of[lg]: v for lg, v in latest.items() if v is not None and lg in uid_of}
    out = []
    for b in load(base, "target_bills"):
        ch = b["uid"] in new_by_uid
        out.append((b["id"], b["uid"], new_by_uid[b["uid"]] if ch else b["deposit"], b["registration"], ch))
    return out


def mikrotik_secrets(base: str):
    by_file: dict[str, dict[int, str]] = {}
    for f, n, t in lines(base, "ppp_secrets"):
        by_file.setdefault(f, {})[n] = t
    out = []
    for f, ls in by_file.items():
        for n, t in ls.items():
            m = re.fullmatch(r"\s{0,2}([0-9]+)\s+;;;\s+(.+)", t)
            nxt = ls.get(n + 1)
            if not m or nxt is None:
                continue
            words = nxt.split()
            if len(words) < 5 or not nxt[0].isspace() or not re.fullmatch(QUAD, words[-1]):
                continue
            if not all(re.fullmatch(r"\w+", words[i], flags=re.ASCII) for i in (0, 1, -2)):
                continue
            password = nxt.strip()[: nxt.strip().rindex(words[-1])].rstrip()[: -len(words[-2])].strip().split(None, 2)[2]
            out.append((f, int(m.group(1)), m.group(2).rstrip(), *words[:2], password, *words[-2:]))
    return out


def ips_to_ints(base: str):
    out = []
    for f, n, t in lines(base, "nas"):
        if t == "":
            continue
        c = t.split("\t")
        ip = c[1] if len(c) > 1 else None
        val = None
        if ip is not None and re.fullmatch(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", ip):
            parts = [int(x) for x in ip.split(".")]
            if all(p <= 255 for p in parts):
                val = (parts[0] << 24) + (parts[1] << 16) + (parts[2] << 8) + parts[3]
        out.append((f, n, ip, val))
    return out


def latest_attributes(base: str) -> dict[tuple[int, int], dict]:
    best: dict[tuple[int, int], dict] = {}
    for r in load(base, "dopvalues"):
        k = (r["parent_id"], r["dopfield_id"])
        if k not in best or r["line_id"] > best[k]["line_id"]:
            best[k] = r
    return best


def split_full_address(base: str, d1: str = " ", d2: str = "/"):
    out = []
    pat = re.compile(f"(.+){re.escape(d1)}(.+){re.escape(d2)}(.{{0,10}})")
    for (pid, attr), r in latest_attributes(base).items():
        if attr != 17:
            continue
        v = r["field_value"]
        m = pat.search(v) if v is not None else None
        if m:
            out.append((pid, v, m.group(1), m.group(2), m.group(3) or None))
        else:
            out.append((pid, v, v, None, None))
    return out


def normalize_speeds(base: str):
    out = []
    for (pid, attr), r in latest_attributes(base).items():
        v = r["field_value"]
        if attr in (1, 2):
            t = v.strip() if v is not None else None
            n = int(t) if t is not None and re.fullmatch(r"[0-9]+", t) else None
            out.append((pid, attr, v, n / 1024 if n else None, None))
        elif attr == 38:
            first = v.split(" ", 1)[0] if v is not None else None
            out.append((pid, attr, v, None, first.replace(",", ".").replace("-", "") if first is not None else None))
    return out


def mac_conflicts(base: str):
    owners: dict[str, list[int]] = {}
    for (pid, attr), r in latest_attributes(base).items():
        if attr != 4:
            continue
        cid = normalize_mac(r["field_value"]).lower()
        if cid == "00:00:00:00:00:00" or not re.fullmatch(r"[0-9a-f]{2}(:[0-9a-f]{2}){5}", cid):
            continue
        owners.setdefault(cid, []).append(pid)
    return [(m, len(ids), sorted(ids)) for m, ids in owners.items() if len(ids) > 1]


def used_fields(base: str):
    rows = load(base, "users")
    cols = list(rows[0].keys()) if rows else []
    present = sorted((c for c in cols if any(r[c] is not None for r in rows)), key=lambda s: s.encode())
    return [(c, i + 1) for i, c in enumerate(present)]
