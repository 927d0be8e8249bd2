"""The stock-transfer feed's reshaping of ``{eventMetadata, payload}`` events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.operators import documents as D

# Copies from eventMetadata into the lineage block (source key, target key).
METADATA_TO_LINEAGE = [
    ("eventType", "eventType"),
    ("eventSource", "source_system_name"),
    ("eventTimestamp", "event_date_time"),
    ("eventCategory", "eventCategory"),
]
# Copies from the reason block to the top level.
REASON_TO_ROOT = [("code", "reason_code"), ("description", "reason_description")]
# Copies from the actor block to the top level.
ACTOR_TO_ROOT = [("type", "actor_type"), ("systemName", "systemName"), ("userId", "userId"), ("deviceType", "deviceType")]


def flatten_transfer_event(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Flatten decoded transfer events into one level; adds ``flat_ok`` and ``flat``.

    If ``eventMetadata`` is present but not an object (null included) the event fails.
    Otherwise, with a missing or ill-typed ``actor``, ``payload`` or ``reason`` taken as
    ``{}``: the payload is hoisted (the child wins; a payload ``base_info`` replaces the
    lineage block, and the copies below then go to the detached old block), metadata
    fields are copied into ``base_info`` and reason and actor fields to the top as text,
    each only when a primitive, and ``eventMetadata`` is removed.
    """
    m = F.col(doc)
    em_raw = J.member(m, "eventMetadata")
    staged = df.withColumns({
        "_t_ok": m.isNotNull() & (em_raw.isNull() | J.is_object(em_raw)),
        "_t_em": D.object_or_empty(m, "eventMetadata"),
        "_t_payload": D.object_or_empty(m, "payload"),
        "_t_base": D.object_or_empty(m, "base_info"),
    })
    staged = staged.withColumns({
        "_t_reason": D.object_or_empty(F.col("_t_payload"), "reason"),
        "_t_actor": D.object_or_empty(F.col("_t_em"), "actor"),
        "_t_hoisted": D.hoist_fields(m, "payload"),
        "_t_payload_has_base": J.has_key(F.col("_t_payload"), "base_info"),
    })
    new_base = D.copy_properties(F.col("_t_em"), F.col("_t_base"), METADATA_TO_LINEAGE)
    staged = staged.withColumn(
        "_t_root",
        F.when(F.col("_t_payload_has_base"), F.col("_t_hoisted"))
        .otherwise(J.put(F.col("_t_hoisted"), "base_info", J.to_variant(new_base))),
    )
    copied = D.copy_properties(F.col("_t_actor"), D.copy_properties(F.col("_t_reason"), F.col("_t_root"), REASON_TO_ROOT), ACTOR_TO_ROOT)
    out = staged.withColumns({
        "flat_ok": F.col("_t_ok"),
        "flat": F.when(F.col("_t_ok"), J.drop_keys(copied, "eventMetadata")),
    })
    return out.drop(*[c for c in out.columns if c.startswith("_t_")])
