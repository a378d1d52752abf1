"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehome.sources.tables import write_once


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Rows of all inputs, matched by column name, with repeated rows removed."""
    return reduce(DataFrame.unionByName, dfs).distinct()


def inventory_diff(held: DataFrame, owner: str, group: str, member: str, model: str) -> DataFrame:
    """For every owner but ``model``, the ``(group, member)`` pairs that the model has and it lacks.

    A NULL member only says that its owner exists. The distinct members of each group are hashed into one digest. Owner and
    model are first matched on group and digest, and only groups left over are
    compared member by member. So owners that follow the model cost a row for
    each group, not one for each member.
    """
    members = F.array_sort(F.collect_set(member))
    groups = write_once(held.groupBy(owner, group).agg(members.alias("_members")).withColumn(
        "_digest", F.sha2(F.to_json("_members"), 256)), "inventory")
    of_model = groups.where(F.col(owner) == model).select(group, "_digest", F.col("_members").alias("_expected"))
    others = groups.where(F.col(owner) != model)
    alike = others.join(of_model.select(group, "_digest"), [group, "_digest"]).select(owner, F.col(group).alias("_alike"))
    agreed = others.select(owner).distinct().join(
        alike.groupBy(owner).agg(F.collect_set("_alike").alias("_agreed")), owner, "left")
    # A model's groups are few, and an owner that has any lists those that differ.
    expected = of_model.agg(F.collect_set(group)).scalar()
    differing = agreed.select(owner, F.explode(F.array_except(
        expected, F.coalesce("_agreed", F.array().cast("array<string>")))).alias(group))
    compared = differing.join(of_model, group).join(others.select(owner, group, "_members"), [owner, group], "left")
    return compared.select(owner, group, F.explode(F.array_except(
        "_expected", F.coalesce("_members", F.array().cast("array<string>")))).alias(member))
