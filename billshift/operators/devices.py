"""Network access servers for the target: one row per device, with identifiers numbered where an IP is shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.operators.ranking import rank_within
from billshift.sources import files

VALUES = list(files.NAS_FILE_LAYOUT)
#: The identifier that a further device on a shared IP gets.
NUMBERED = "NAS_"


def shared_ip(ip: str = "nas_ip"):
    """The address that a device counts for; devices without one share 0.0.0.0."""
    return F.when(F.col(ip) == "", F.lit("0.0.0.0")).otherwise(F.col(ip))


def landed_devices(landing: DataFrame) -> DataFrame:
    """The different devices of the landed files, MACs normalised: their values and ``_at``, the first line that has them."""
    rows = files.nas_rows(landing).withColumn("mac", files.normalize_nas_mac("mac"))
    return rows.groupBy(*VALUES).agg(F.min(F.struct("file_name", "line_no")).alias("_at"))


def numbered_devices(devices: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Target rows for ``landed_devices``, in line order; a device on an IP that n others hold before it becomes NAS_<n+1>.

    ``earlier`` has devices (nas_ip) that come before all of these.
    ``landed_identifier`` is the identifier as it was in the file.
    """
    ranked = rank_within(devices.withColumn("_ip", shared_ip()), ["_ip"], ["_at"], rank_col="_n")
    if earlier is not None:
        taken = earlier.groupBy(shared_ip().alias("_ip")).agg(F.count(F.lit(1)).alias("_taken"))
        ranked = ranked.join(taken, "_ip", "left").withColumn("_n", F.col("_n") + F.coalesce("_taken", F.lit(0)))
    identifier = F.when(F.col("_n") > 1, F.concat(F.lit(NUMBERED), F.col("_n").cast("string"))).otherwise(F.col("nas_identifier"))
    return ranked.select("_at.file_name", "_at.line_no", "nas_name", "nas_ip", "mac", identifier.alias("nas_identifier"), "nas_describe", F.col("nas_identifier").alias("landed_identifier"))


def without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` whose five device values no row of ``others`` has."""
    others = others.select(*[F.col(c).alias(f"_{c}") for c in VALUES])
    return rows.join(others, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VALUES], "left_anti")


def import_nas(landing: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Accepted devices from the device files, with identifiers numbered per shared IP.

    A line equal (after MAC normalisation) to an earlier line is skipped. The
    n-th device on an IP (n > 1) gets the identifier NAS_n. Devices that the
    target already has (``existing``) count first, except for those that came
    from these very lines: so a rerun gives the same numbers, finds its rows
    present and adds nothing.
    """
    devices = landed_devices(landing)
    if existing is None:
        return numbered_devices(devices).drop("landed_identifier")
    same = [c for c in VALUES if c != "nas_identifier"]
    landed = devices.select(*[F.col(c).alias(f"_{c}") for c in VALUES])
    own = F.col("nas_identifier").eqNullSafe(F.col("_nas_identifier")) | F.col("nas_identifier").rlike(f"^{NUMBERED}[0-9]+$")
    others = existing.join(landed, [*[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same], own], "left_anti")
    return without(numbered_devices(devices, others).drop("landed_identifier"), existing)
