"""Compatible schema changes applied to stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.contracts import LINEAGE_COLUMNS, FeedContract


def migrated_layout(old: FeedContract, new: FeedContract) -> list[tuple[str, object]]:
    """Column names and types after a compatible change from ``old`` to ``new``.

    Old published fields keep their order (with the new, possibly wider, type);
    published fields new to the contract follow; lineage columns come last.
    Fields the new contract drops for privacy are not added.
    """
    new_types = {f.name: f.spark_type for f in new.published_fields}
    layout = [(f.name, new_types.get(f.name, f.spark_type)) for f in old.published_fields]
    known = {f.name for f in old.published_fields}
    layout += [(f.name, f.spark_type) for f in new.published_fields if f.name not in known]
    lineage = {f.name: f.dataType for f in old.silver_schema().fields if f.name in LINEAGE_COLUMNS}
    layout += [(c, lineage[c]) for c in LINEAGE_COLUMNS]
    return layout


def migrate_rows(silver: DataFrame, old: FeedContract, new: FeedContract) -> DataFrame:
    """Rewrite rows into the new layout: new columns null, numbers widened, values kept."""
    present = set(silver.columns)
    cols = []
    for name, dtype in migrated_layout(old, new):
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return silver.select(*cols)
