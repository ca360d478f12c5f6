"""Aggregate tables that streams update incrementally, without a full rewrite for every batch."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.sources.tables import Tables
from ledgerhound.sources.warehouse import WriteTransaction, Warehouse

FOLD_AFTER_BATCHES = 32


@dataclass(frozen=True)
class IncrementalAggregate:
    """A merge-on-read aggregate table to which each batch appends its partial aggregates.

    ``keys`` maps grouping columns to their types, and ``measures`` maps columns to their type and the aggregate
    function that merges them. Merged rows that don't satisfy the SQL predicate ``keep`` are dropped.
    """

    name: str
    keys: Mapping[str, str]
    measures: Mapping[str, tuple[str, str]]
    keep: str = "true"

    def declare(self, warehouse: Warehouse) -> None:
        """Create an empty table if it does not exist."""
        warehouse.declare(
            {
                self.name: {
                    **self.keys,
                    **{name: dtype for name, (dtype, _) in self.measures.items()},
                }
            }
        )

    def fold(self, rows: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        aggs = [
            F.expr(f"CAST({func}({name}) AS {dtype}) AS {name}")
            for name, (dtype, func) in self.measures.items()
        ]
        return rows.groupBy(*self.keys).agg(*aggs).where(self.keep)

    def read(self, tables: Tables) -> DataFrame:
        """Return the current merged aggregates."""
        return self.fold(tables[self.name])

    def add(self, change: WriteTransaction, rows: DataFrame) -> None:
        """Aggregate and append ``rows``, periodically compacting the partial aggregates to keep reads cheap."""
        change.append(self.name, self.fold(rows))
        if len(change.folders(self.name)) > FOLD_AFTER_BATCHES:
            change.replace(self.name, self.read(change))
