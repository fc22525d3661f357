"""Subscriber-level selection, identity and status jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billshift.functions.text import NUL, strip_white_space, truthy
from billshift.operators.ranking import rank_within

DEFAULT_PASSWORD = "-"


def select_accounts(
    users: DataFrame,
    id_range: tuple[int, int] | None = None,
    logins: Sequence[str] | DataFrame | None = None,
    exclude_groups: Sequence[int] | None = None,
    groups: Sequence[int] | None = None,
    login_like: str | None = None,
    tariffs: Sequence[int] | None = None,
    tariff_col: str = "paket",
) -> DataFrame:
    """One migration batch: the first selector given among id range, logins,
    excluded groups and groups applies; ``login_like`` and ``tariffs`` are
    extra filters combined with AND. A login list may be a one-column
    DataFrame, which is joined rather than inlined."""
    out = users
    if id_range is not None:
        lo, hi = id_range
        out = out.filter(F.col("id").between(lo, hi))
    elif logins is not None:
        if isinstance(logins, DataFrame):
            wanted = logins.select(F.col(logins.columns[0]).alias("_login")).distinct()
            out = out.join(wanted, out["name"] == wanted["_login"], "left_semi")
        else:
            out = out.filter(F.col("name").isin(list(logins)))
    elif exclude_groups is not None:
        out = out.filter(~F.col("grp").isin(list(exclude_groups)))
    elif groups is not None:
        out = out.filter(F.col("grp").isin(list(groups)))
    if login_like is not None:
        out = out.filter(F.col("name").like(login_like))
    if tariffs is not None:
        out = out.filter(F.col(tariff_col).isin(list(tariffs)))
    return out


def login_of(name_col: str = "name"):
    """The exported login: the name with all white space removed."""
    return strip_white_space(F.col(name_col))


def exportable(users: DataFrame, name_col: str = "name") -> DataFrame:
    """Rows whose login survives export: name truthy and non-empty once white space is gone."""
    return users.filter(truthy(name_col) & (login_of(name_col) != ""))


def invalid_logins(users: DataFrame, strict: bool = False) -> DataFrame:
    """(id, name, reason) for logins that cannot be exported."""
    name = F.col("name")
    reason = F.when(~truthy(name), F.lit("falsy"))
    if strict:
        reason = reason.when(name.startswith(NUL), F.lit("nul")).when(name.rlike("[0-9]+-[0-9]+"), F.lit("digits_dash"))
    return users.select("id", "name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def drop_invalid_logins(df: DataFrame, login_col: str = "login", strict: bool = False) -> DataFrame:
    out = df.filter(truthy(login_col))
    if strict:
        out = out.filter(~F.col(login_col).startswith(NUL) & ~F.col(login_col).rlike("[0-9]+-[0-9]+"))
    return out


def drop_blank_values(df: DataFrame, cols, nul_led: bool = True) -> DataFrame:
    """Null values in ``cols`` that carry no letter, digit or underscore (and, with ``nul_led``, NUL-led ones)."""
    from billshift.functions.text import blank_to_null, has_word_character

    out = {}
    for c in cols:
        v = F.col(f"`{c}`")
        out[c] = blank_to_null(v) if nul_led else F.when(has_word_character(v), v)
    return df.withColumns(out)


def clean_identifiers(
    df: DataFrame,
    logins: Sequence[str] = (),
    contracts: Sequence[str] = (),
    ips: Sequence[str] = (),
    lower_logins: bool = False,
    max_lengths: dict[str, int] | None = None,
) -> DataFrame:
    """White space out of logins (optionally lower-cased), '-' out of contract ids, ';' out of IPs,
    and values cut to the target's column lengths (e.g. login 20, name 120, tariff name 60)."""
    out = {}
    for c in logins:
        v = strip_white_space(F.col(f"`{c}`"))
        out[c] = F.lower(v) if lower_logins else v
    for c in contracts:
        out[c] = F.replace(F.col(f"`{c}`"), F.lit("-"), F.lit(""))
    for c in ips:
        out[c] = F.replace(F.col(f"`{c}`"), F.lit(";"), F.lit(""))
    df = df.withColumns(out) if out else df
    if max_lengths:
        df = df.withColumns({c: F.left(F.col(f"`{c}`"), F.lit(n)) for c, n in max_lengths.items()})
    return df


def fill_password(c, default: str = DEFAULT_PASSWORD, all_nul: bool = False):
    """The password, or ``default`` when falsy (and, with ``all_nul``, when made only of NUL)."""
    c = F.col(c) if isinstance(c, str) else c
    bad = ~truthy(c)
    if all_nul:
        bad = bad | c.rlike(f"^{NUL}+$")
    return F.when(bad, F.lit(default)).otherwise(c)


def export_identity(users: DataFrame, default_password: str = DEFAULT_PASSWORD) -> DataFrame:
    """(id, login, password, uid) as the import file writes them."""
    kept = exportable(users)
    uid = F.when(F.col("id") == 0, login_of()).otherwise(F.col("id").cast("string"))
    return kept.select("id", login_of().alias("login"), fill_password("passwd", default_password).alias("password"), uid.alias("uid"))


def account_status(users: DataFrame) -> DataFrame:
    """(id, state, disable, deleted): blocked -> 4, frozen -> 3; deleted flag for state 3."""
    s = F.col("state")
    disable = F.when(s == 1, 4).when(s == 2, 3).otherwise(0)
    deleted = F.when(s == 3, 1).otherwise(0)
    return users.select("id", "state", disable.cast("int").alias("disable"), deleted.cast("int").alias("deleted"))


def holders(df: DataFrame, key: str, member: str, min_count: int = 2) -> DataFrame:
    """(key, n, members ascending) for keys held by at least ``min_count`` rows.

    The count is pre-aggregated per task; only keys that pass the threshold
    have their member list built.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    shared = df.join(counts.select(key), key, "left_semi")
    lists = shared.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(member)).alias("members"))
    return lists


def duplicate_logins(users: DataFrame) -> DataFrame:
    """(login, n, ids) for logins (white space removed) held by more than one subscriber."""
    rows = exportable(users).select(login_of().alias("login"), "id")
    return holders(rows, "login", "id").withColumnRenamed("members", "ids")


def suffix_duplicate_logins(users: DataFrame) -> DataFrame:
    """(id, login, rank, record_key): login for the first holder by id, login__n for later ones."""
    rows = exportable(users).select("id", login_of().alias("login"))
    ranked = rank_within(rows, ["login"], ["id"], rank_col="rank")
    key = F.when(F.col("rank") == 1, F.col("login")).otherwise(F.concat(F.col("login"), F.lit("__"), F.col("rank").cast("string")))
    return ranked.select("id", "login", "rank", key.alias("record_key"))


def limit_accounts(users: DataFrame, n: int, order: Sequence[str] = ("id",)) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps only its own n best)."""
    return users.orderBy(*order).limit(n)


def used_fields(df: DataFrame) -> DataFrame:
    """(field, position): columns that are not NULL in some row, numbered in byte order of their names."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").alias("n")) for c in df.columns])).alias("_f")
    ).select("_f.*")
    present = stacked.filter(F.col("n") > 0)
    # At most one row per column of the schema, so a single ordered window is cheap.
    w = Window.orderBy(F.col("field").cast("binary"))
    return present.select("field", F.row_number().over(w).cast("int").alias("position"))


def export_summary(users: DataFrame) -> DataFrame:
    """One row: total rows, exported rows, and whether the export is empty."""
    ok = truthy("name") & (login_of() != "")
    agg = users.agg(F.count(F.lit(1)).alias("total"), F.count(F.when(ok, 1)).alias("exported"))
    return agg.select(F.col("total").cast("long"), F.col("exported").cast("long"), (F.col("exported") == 0).alias("empty"))


def resolve_logins(users: DataFrame, target_users: DataFrame) -> DataFrame:
    """(id, name, target_uid, bill_id, matched): target uid and bill id by exact login, 0 when unmatched."""
    t = target_users.select(F.col("id").alias("_tlogin"), F.col("uid").alias("_tuid"), F.col("bill_id").alias("_tbill"))
    out = users.select("id", "name").join(t, users["name"] == t["_tlogin"], "left")
    matched = F.col("_tlogin").isNotNull()
    return out.select(
        "id",
        "name",
        F.when(matched, F.col("_tuid")).otherwise(F.lit(0)).cast("long").alias("target_uid"),
        F.when(matched, F.col("_tbill")).otherwise(F.lit(0)).cast("long").alias("bill_id"),
        matched.alias("matched"),
    )


LOGIN_OUTCOMES = ("no_login", "exact", "after_cleaning", "none")


def login_match_report(users: DataFrame, target_users: DataFrame) -> DataFrame:
    """(outcome, subscribers): exact login match, match only after cleaning, or none."""
    exact = target_users.select(F.col("id").alias("_exact")).distinct()
    loose = target_users.select(F.lower("id").alias("_loose")).distinct()
    u = users.select("id", "name", F.lower(login_of()).alias("_clean"))
    u = u.join(exact, u["name"] == exact["_exact"], "left").join(loose, F.col("_clean") == loose["_loose"], "left")
    outcome = (
        F.when(~truthy("name"), F.lit("no_login"))
        .when(F.col("_exact").isNotNull(), F.lit("exact"))
        .when(F.col("_loose").isNotNull(), F.lit("after_cleaning"))
        .otherwise(F.lit("none"))
    )
    counted = u.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("subscribers"))
    spark = users.sparkSession
    labels = spark.createDataFrame([(o,) for o in LOGIN_OUTCOMES], "outcome string")
    return labels.join(counted, "outcome", "left").select("outcome", F.coalesce("subscribers", F.lit(0)).cast("long").alias("subscribers"))


def target_users_without_source(users: DataFrame, target_users: DataFrame) -> DataFrame:
    """Target users whose login no source subscriber holds exactly (candidates for clean-up before loading)."""
    names = users.select(F.col("name").alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    return target_users.join(names, target_users["id"] == names["_name"], "left_anti").select("uid", "id", "bill_id")
