"""Migrate tables from a shared namespace to their own layers, backing up each one first."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.plans.inventory import take_inventory
from routeloom.session import run_concurrently
from routeloom.storage.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)


def specs_for_layer(layer: str, specs: Sequence[TableSpec]) -> list[TableSpec]:
    """Return copies of `specs` for `layer`, clearing the declared schema so the stored one is used."""
    return [replace(spec, layer=layer, schema=None) for spec in specs]


def migrate_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec], old_layer: str, backup_layer: str
) -> list[str]:
    """Copy each table from `old_layer` to `backup_layer`, then move it to the layer in its spec.

    Returns the names of the tables that failed. These stay in place and do not block the others.
    Tables that have already been migrated are skipped, so rerunning is safe.
    """

    def migrate(spec: TableSpec) -> bool:
        old_table = warehouse.table(replace(spec, layer=old_layer))
        try:
            if old_table.exists():
                warehouse.table(TableSpec(backup_layer, spec.name)).overwrite(
                    old_table.read()
                )
                old_table.move_to(spec.layer)
        except Exception:
            log.exception("%s stays in %s", spec.name, old_layer)
            return False
        return True

    for layer in {backup_layer, *(spec.layer for spec in specs)}:
        warehouse.create_layer(layer)
    results = run_concurrently(
        warehouse.spark, [partial(migrate, spec) for spec in specs]
    )
    return [spec.name for spec, succeeded in zip(specs, results) if not succeeded]


def migration_report(
    warehouse: Warehouse, specs: Sequence[TableSpec], old_layer: str, backup_layer: str
) -> DataFrame:
    """Report each table's backup and target row counts, and whether it still exists in `old_layer`."""
    all_specs = [
        *specs,
        *specs_for_layer(old_layer, specs),
        *specs_for_layer(backup_layer, specs),
    ]
    is_old, is_backup = (
        F.col("layer") == layer.upper() for layer in (old_layer, backup_layer)
    )
    is_target = ~is_old & ~is_backup

    def max_if(condition: Column, col_name: str) -> Column:
        return F.max(F.when(condition, F.col(col_name)))

    per_table = take_inventory(warehouse, all_specs).groupBy("table_name")
    return per_table.agg(
        max_if(is_target, "layer").alias("target_layer"),
        max_if(is_backup, "row_count").alias("backup_rows"),
        max_if(is_target, "row_count").alias("moved_rows"),
        max_if(is_old, "row_count").isNotNull().alias("left_behind"),
    )
