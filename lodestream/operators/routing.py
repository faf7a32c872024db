"""Routing of joined records: default tenant, branch split, output shapes.

A record goes to the enriched topic only when the tenant it saw has a name
that is not blank. Blank is tested on the name, not on whether a tenant
matched: a matched tenant with a whitespace-only name is dead-lettered too, and
a real tenant with id 0 is not the default tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..schemas import BRANCH_JOIN_OK, BRANCH_TENANT_NOT_FOUND, DEAD_LETTER_TOPIC, ENRICHED_TOPIC


def tenant_or_default(df: DataFrame, image: str = "image") -> DataFrame:
    """Narrow the seen tenant to id and name; no tenant becomes ``(0, '')``.

    Adds ``matched``, ``tenant_id`` and ``tenant_name``. A seen tenant with a
    null name keeps the null.
    """
    matched = F.col(image).isNotNull()
    return df.select(
        "*",
        matched.alias("matched"),
        F.when(matched, F.col(f"{image}.id")).otherwise(F.lit(0).cast("long")).alias("tenant_id"),
        F.when(matched, F.col(f"{image}.name")).otherwise(F.lit("")).alias("tenant_name"),
    )


def join_ok(tenant_name: Column) -> Column:
    """Predicate of the first branch: the tenant name is not null or blank."""
    return ~is_blank(tenant_name)


def branch_split(df: DataFrame, tenant_name: str = "tenant_name") -> DataFrame:
    """Name the first branch whose predicate holds; every row gets one."""
    ok = join_ok(F.col(tenant_name))
    return df.withColumn(
        "branch", F.when(ok, F.lit(BRANCH_JOIN_OK)).otherwise(F.lit(BRANCH_TENANT_NOT_FOUND))
    )


def route_topic(df: DataFrame, tenant_name: str = "tenant_name") -> DataFrame:
    """Add the output ``topic`` of each record from its branch."""
    ok = join_ok(F.col(tenant_name))
    return df.withColumn("topic", F.when(ok, F.lit(ENRICHED_TOPIC)).otherwise(F.lit(DEAD_LETTER_TOPIC)))


def branches(df: DataFrame, column: str = "topic") -> dict[str, DataFrame]:
    """Split a routed DataFrame into one DataFrame per branch value."""
    return {
        ENRICHED_TOPIC: df.where(F.col(column) == ENRICHED_TOPIC),
        DEAD_LETTER_TOPIC: df.where(F.col(column) == DEAD_LETTER_TOPIC),
    }


def enriched_record(df: DataFrame) -> DataFrame:
    """Nest customer and tenant into one value with two sub-records."""
    return df.withColumn(
        "value",
        F.struct(
            F.struct(F.col("customer_id").alias("id"), F.col("customer_name").alias("name")).alias("customer"),
            F.struct(F.col("tenant_id").alias("id"), F.col("tenant_name").alias("name")).alias("tenant"),
        ),
    )


def dead_letter_unwrap(df: DataFrame) -> DataFrame:
    """Reduce dead letters to the rebuilt key and the bare customer."""
    return df.where(F.col("topic") == DEAD_LETTER_TOPIC).drop("tenant_id", "tenant_name")
