"""Target-table loads: a source's tables reshaped into the target system's tables.

Each function returns target-shaped DataFrames; :func:`billshift.sinks.tables.write_tables`
writes them. Updates of the target (tariff assignment, address backfill) are
expressed as joins producing the new full table, written as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.money import MONEY
from billshift.functions.net import ip_to_int
from billshift.operators.ranking import ordinal

LOOPBACK_IP = 2130706433  # 127.0.0.1 as an integer
MIGRATION_ADMIN = 2
MIGRATION_NOTE = "Migration"
FALLBACK_TARIFF = 111
MODEM_UID = 2
MODEM_TARIFF = 1
MODEM_PREFIX = "172.17."
POOL_SIZE = 253
MAIN_DISTRICT = "Main District"


def migrate_ip_pools(sectors: DataFrame) -> DataFrame:
    """Network sectors as static target IP pools of 253 addresses."""
    return sectors.select(
        F.col("sector").alias("name"),
        ip_to_int("mask").alias("netmask"),
        ip_to_int("subnet").alias("ip"),
        F.col("dns_serv").alias("dns"),
        ip_to_int("routers").alias("gateway"),
        F.col("vlanid").cast("int").alias("vlan"),
        F.concat_ws("/", F.col("iface"), F.col("sectorid").cast("string")).alias("comments"),
        F.lit(1).alias("static"),
        F.lit(POOL_SIZE).alias("counts"),
    )


def account_disable(killed, state):
    """Killed accounts are disabled unless their state is 3."""
    return F.when(killed == "killed", F.when(state == 3, 0).otherwise(1)).otherwise(0).cast("int")


def migrate_core_tables(abon: DataFrame, groups: DataFrame) -> dict[str, DataFrame]:
    """users, bills and groups of the target; uid and bill id are the source id."""
    users = abon.select(
        F.col("id").alias("uid"),
        F.col("login").alias("id"),
        F.col("groups").alias("gid"),
        account_disable(F.col("killed"), F.col("state")).alias("disable"),
        F.col("id").alias("bill_id"),
        F.col("datetime").alias("registration"),
        F.col("password"),
    )
    bills = abon.select("id", F.col("id").alias("uid"), F.col("depozit").cast(MONEY).alias("deposit"), F.col("datetime").alias("registration"))
    grp = groups.select(F.col("id").alias("gid"), "name", F.col("comment").alias("descr"))
    return {"users": users, "bills": bills, "groups": grp}


def opening_deposit_payments(abon: DataFrame, load_time) -> DataFrame:
    """One payment per subscriber for its deposit, from the migration admin and the loopback IP."""
    return abon.select(
        F.lit(load_time).cast("timestamp").alias("date"),
        F.col("depozit").cast(MONEY).alias("sum"),
        F.lit(LOOPBACK_IP).cast("long").alias("ip"),
        F.col("id").alias("uid"),
        F.lit(MIGRATION_ADMIN).alias("aid"),
        F.lit(MIGRATION_NOTE).alias("inner_describe"),
    )


def computer_services(computers: DataFrame) -> DataFrame:
    """Subscribers' computers: uid, integer IP, MAC and port."""
    return computers.select(F.col("user").alias("uid"), ip_to_int("ip").alias("ip"), F.col("mac").alias("cid"), F.col("port").cast("string").alias("port"))


def modem_services(modems: DataFrame) -> DataFrame:
    """Modems in 172.17.*, which all belong to uid 2 and have tariff 1."""
    return modems.filter(F.col("ip").startswith(MODEM_PREFIX)).select(
        F.lit(MODEM_UID).cast("long").alias("uid"),
        ip_to_int("ip").alias("ip"),
        F.col("mac").alias("cid"),
        F.lit(MODEM_TARIFF).cast("long").alias("tp_id"),
        F.concat(F.col("name_m"), F.col("type")).alias("comments"),
    )


def internet_services(computers: DataFrame, modems: DataFrame) -> DataFrame:
    """The services of computers and modems in one table."""
    return computer_services(computers).unionByName(modem_services(modems), allowMissingColumns=True)


def assign_service_tariffs(services: DataFrame, abon: DataFrame, plans: DataFrame, fallback: int = FALLBACK_TARIFF) -> DataFrame:
    """Set each service's tp_id from its subscriber's tariff; a matched plan with NULL tp_id gives the fallback.

    Services whose subscriber has no matching plan keep their tp_id.
    """
    per_user = abon.select(F.col("id").alias("_ab"), F.col("tarif")).join(plans.select(F.col("id").alias("tarif"), F.col("tp_id").alias("_plan_tp")), "tarif", "inner")
    per_user = per_user.groupBy("_ab").agg(F.max(F.coalesce("_plan_tp", F.lit(fallback))).alias("_new_tp"))
    s = services if "tp_id" in services.columns else services.withColumn("tp_id", F.lit(None).cast("long"))
    out = s.join(per_user, s["uid"] == per_user["_ab"], "left")
    return out.withColumn("tp_id", F.coalesce(F.col("_new_tp"), F.col("tp_id"))).drop("_ab", "_new_tp")


def migrate_periodic_tariffs(tariffs: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Daily tariffs get period 0 and the day cost; others period 1 and the full cost. ``ids`` picks some of them."""
    daily = F.col("dayORmonth") == "day"
    chosen = tariffs if ids is None else tariffs.filter(F.col("id").isin(list(ids)))
    return chosen.select(
        "id",
        "name",
        F.when(daily, 0).otherwise(1).alias("period"),
        F.when(daily, F.col("cost_day")).otherwise(F.col("cost")).cast(MONEY).alias("price"),
    )


def migrate_personal_info(abon: DataFrame, streets: DataFrame) -> DataFrame:
    """Personal data rows: names, passport, contract, flat, building and street name by lookup."""
    s = streets.select(F.col("id").alias("_st"), F.col("street").alias("address_street"))
    a = abon.join(s, abon["street"] == s["_st"], "left")
    return a.select(
        F.col("id").alias("uid"),
        F.col("first_name").alias("fio"),
        F.col("second_name").alias("fio2"),
        F.col("third_name").alias("fio3"),
        "email",
        F.col("comment").alias("comments"),
        F.col("pass_data").alias("pasport_grant"),
        F.col("pass").alias("pasport_num"),
        F.col("apartment").alias("address_flat"),
        F.col("house").alias("address_build"),
        "address_street",
        F.col("id").cast("string").alias("contract_id"),
        F.col("actual").alias("_actual_mob"),
        F.col("category").alias("_connection_type"),
        F.lit(0).cast("long").alias("location_id"),
    )


def build_address_dimensions(people: DataFrame) -> dict[str, DataFrame]:
    """One district, the distinct streets and the distinct (street, building) pairs, each with an id."""
    spark = people.sparkSession
    districts = spark.range(1, 2).select(F.col("id"), F.lit(MAIN_DISTRICT).alias("name"), F.lit("").alias("comments"))
    names = people.filter(F.col("address_street").isNotNull()).select(F.col("address_street").alias("name")).distinct()
    streets = ordinal(names, ["name"], col="id").select(F.col("id").cast("long"), "name", F.lit(1).cast("long").alias("district_id"))
    pairs = people.filter(F.col("address_street").isNotNull()).select(F.col("address_street").alias("name"), F.col("address_build").alias("number")).distinct()
    pairs = pairs.join(streets.select(F.col("id").alias("street_id"), "name"), "name", "inner")
    builds = ordinal(pairs, ["street_id", "number"], col="id").select(F.col("id").cast("long"), "street_id", "number")
    return {"districts": districts, "streets": streets, "builds": builds}


def backfill_locations(people: DataFrame, streets: DataFrame, builds: DataFrame) -> DataFrame:
    """Fill location_id from street name and building number where it is 0."""
    s = streets.select(F.col("id").alias("_sid"), F.col("name").alias("_sname"))
    b = builds.select(F.col("id").alias("_bid"), F.col("street_id").alias("_bstreet"), F.col("number").alias("_bnum"))
    p = people.join(s, people["address_street"] == s["_sname"], "left")
    p = p.join(b, (p["_sid"] == b["_bstreet"]) & (p["address_build"] == b["_bnum"]), "left")
    return p.withColumn("location_id", F.when(F.col("location_id") == 0, F.col("_bid")).otherwise(F.col("location_id"))).drop(
        "_sid", "_sname", "_bid", "_bstreet", "_bnum"
    )


def subscriber_contacts(abon: DataFrame) -> DataFrame:
    """Non-empty phone (type 2) and mobile (type 1) as contact rows."""
    long = abon.select(
        F.col("id").alias("uid"),
        F.explode(F.array(F.struct(F.lit(2).alias("type_id"), F.col("phone").alias("value")), F.struct(F.lit(1).alias("type_id"), F.col("mobile").alias("value")))).alias("_c"),
    ).select("uid", "_c.type_id", "_c.value")
    return long.filter(F.col("value").isNotNull() & (F.col("value") != ""))


def migrate_fees(service_log: DataFrame) -> DataFrame:
    """Service charges as fees; the amount is both the sum and the last deposit."""
    return service_log.select(
        F.col("user").alias("uid"),
        F.col("user").alias("bill_id"),
        F.col("tarif").cast("string").alias("dsc"),
        F.col("date_start").alias("date"),
        F.col("summa").cast(MONEY).alias("sum"),
        F.col("summa").cast(MONEY).alias("last_deposit"),
    )


def nika_migration(tables: Mapping[str, DataFrame], load_time) -> dict[str, DataFrame]:
    """Every target table of a Nika-style migration."""
    abon = tables["abon"]
    out = migrate_core_tables(abon, tables["groups"])
    out["payments"] = opening_deposit_payments(abon, load_time)
    # Modems keep their own tariff, so subscribers' tariffs are set before they join.
    computers = assign_service_tariffs(computer_services(tables["comp"]), abon, tables["tarif_plans"])
    out["internet_main"] = computers.unionByName(modem_services(tables["modem"]), allowMissingColumns=True)
    out["abon_tariffs"] = migrate_periodic_tariffs(tables["new_tarif"])
    people = migrate_personal_info(abon, tables["streets"])
    dims = build_address_dimensions(people)
    out.update(dims)
    out["users_pi"] = backfill_locations(people, dims["streets"], dims["builds"])
    out["users_contacts"] = subscriber_contacts(abon)
    out["fees"] = migrate_fees(tables["stat_serv_new"])
    return out


def as_rows(frames: Mapping[str, DataFrame], key: str = "uid") -> DataFrame:
    """All target tables as one frame of (table, key, row as JSON), for review and comparison."""
    parts = []
    for name, df in frames.items():
        k = F.col(key).cast("string") if key in df.columns else F.col(df.columns[0]).cast("string")
        parts.append(df.select(F.lit(name).alias("table"), k.alias("key"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
