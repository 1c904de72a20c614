"""Key-based loads: upserts and SCD Type 2 merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, zeroifnull

from tillhouse.functions import all_not_null
from tillhouse.functions.dates import DayLike, day_literal
from tillhouse.operators.joins import union_all
from tillhouse.schemas import DATE, BOOLEAN, INT, STRING, TableSpec, columns
from tillhouse.scratch import spool
from tillhouse.sources.stored import MonthlyTable, StoredTable

STORE_NAME_HISTORY = TableSpec(
    "store_name_history",
    columns(
        store_code=STRING,
        version_no=INT,
        store_name=STRING,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
    ),
    key=("store_code", "version_no"),
)


def upsert(table: MonthlyTable, source_df: DataFrame) -> DataFrame:
    """Upsert ``source_df`` into the table and return each changed key with its ``outcome``.

    Only the affected month partitions are rewritten, all in one write, so a row whose date changes
    is removed from its old partition and added to the new one in the same operation.
    """
    key_cols = list(table.spec.key)
    all_cols = table.spec.columns
    target_df = table.create().read().select(*key_cols, struct(*all_cols).alias("old"))
    changes = spool(
        source_df.select(*key_cols, struct(*all_cols).alias("new"))
        .join(target_df, key_cols, "left")
        .filter(~col("new").eqNullSafe(col("old")))
    )
    new_rows = changes.select("new.*").distinct()
    old_rows = changes.filter(all_not_null("old")).select("old.*")
    if partitions := table.partitions_of(union_all(new_rows, old_rows)):
        unchanged_rows = table.read_partitions(partitions).join(
            changes, key_cols, "left_anti"
        )
        table.replace_partitions(
            table.compacted(union_all(unchanged_rows, new_rows)), partitions
        )
    outcome = when(col("old").isNull(), "inserted").otherwise("updated")
    return changes.select(*key_cols, outcome.alias("outcome")).distinct()


def merge_store_names(
    history: StoredTable, stores: DataFrame, effective: DayLike | None
) -> None:
    """Apply an SCD Type 2 merge: expire versions absent from ``stores`` and insert new names.

    Pass ``effective=None`` for the initial merge, whose names predate the recorded history.
    """
    versions = history.create().read()
    valid_from = lit(None).cast(DATE) if effective is None else day_literal(effective)
    # Join on a struct so that the name comparison is null-safe.
    join_key = struct("store_code", "store_name").alias("identity")
    source_df = stores.select(join_key, lit(True).alias("listed"))

    is_superseded = col("is_current") & col("listed").isNull()
    existing_versions = (
        versions.select("*", join_key)
        .join(source_df, "identity", "left")
        .withColumn(
            "valid_to", when(is_superseded, valid_from - 1).otherwise(col("valid_to"))
        )
    )
    max_versions = versions.groupBy("store_code").agg(
        F.max("version_no").alias("last_no")
    )
    new_versions = (
        source_df.join(
            versions.filter("is_current").select(join_key), "identity", "left_anti"
        )
        .select("identity.*")
        .join(max_versions, "store_code", "left")
        .withColumns(
            {"version_no": zeroifnull("last_no") + 1, "valid_from": valid_from}
        )
    )
    history.replace_all(
        union_all(existing_versions, new_versions).withColumn(
            "is_current", isnull("valid_to")
        )
    )
