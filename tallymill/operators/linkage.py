"""Record linkage of phone numbers based on shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.traffic import record_volume
from tallymill.plans.graphs import connected_components
from tallymill.plans.joins import lookup_join
from tallymill.plans.lineage import materialize


def linked_subscribers(records: DataFrame) -> DataFrame:
    """Group phones that share devices, directly or transitively, and sum each group's traffic.

    Returns `(phone, group_phone, group_size, group_volume)`. Each phone is linked only to the
    minimum phone number on each of its devices, so a device with n phones yields n - 1 edges.
    """
    usage = materialize(
        records.filter(F.col("phone").isNotNull())
        .groupBy("phone", "device")
        .agg(F.sum(record_volume()).alias("volume"))
    )
    phone_devices = usage.filter(F.col("device").isNotNull())
    shared_devices = (
        phone_devices.groupBy("device")
        .agg(F.min("phone").alias("target"), F.count("*").alias("phones"))
        .filter(F.col("phones") > 1)
    )
    edges = lookup_join(phone_devices, shared_devices, "device").select(
        F.col("phone").alias("source"), "target"
    )
    phones = materialize(
        usage.groupBy("phone")
        .agg(F.sum("volume").alias("volume"))
        .join(
            connected_components(edges).withColumnRenamed("node", "phone"),
            "phone",
            "left",
        )
        .withColumn("component", F.coalesce("component", "phone"))
    )
    groups = phones.groupBy("component").agg(
        F.min("phone").alias("group_phone"),
        F.count("*").alias("group_size"),
        F.sum("volume").alias("group_volume"),
    )
    return lookup_join(phones, groups, "component").drop("component", "volume")
