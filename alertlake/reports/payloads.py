"""Field profiling for schemaless event payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.flatten import flatten_to_leaves


def _field_descriptor(leaf: Column) -> Column:
    return F.struct(
        F.regexp_replace(leaf["flat_key"], r"\[\d+\]", "[]").alias("field_path"),
        leaf["value_type"].alias("value_type"),
    )


def field_profile(events: DataFrame) -> DataFrame:
    """Return leaf counts, event counts and first and last archive times by alert type, field and value type.

    Array indexes are stripped from field paths. mixed_types flags fields with more than one non-null type.
    """
    flattened = events.withColumn("flat", flatten_to_leaves("event_json"))
    # Flag each field's first leaf per event to avoid a distinct count, which would shuffle every leaf.
    flagged_fields = F.transform(
        "fields",
        lambda field, i: field.withField(
            "is_first", ~field.eqNullSafe(F.get("fields", i - 1))
        ),
    )
    profile = (
        flattened.withColumn(
            "fields", F.sort_array(F.transform("flat.leaves", _field_descriptor))
        )
        .select("alert_type", "archived_at", F.inline(flagged_fields))
        .groupBy("alert_type", "field_path", "value_type")
        .agg(
            F.count("*").alias("leaf_count"),
            F.count_if("is_first").alias("event_count"),
            F.min("archived_at").alias("first_archived_at"),
            F.max("archived_at").alias("last_archived_at"),
        )
    )
    type_count = F.count_if(F.col("value_type") != "null").over(
        Window.partitionBy("alert_type", "field_path")
    )
    return profile.withColumn("mixed_types", type_count > 1)
