"""Datasets for the three alert charts. All count graph paths, so an alert counts once per user of its device."""

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.seeded import draw
from ledgerhound.operators.graph import Graph, path_counts
from ledgerhound.policy import SEVERITIES
from ledgerhound.primitives.ordered import assign_row_numbers, slice_by_uniform_position
from ledgerhound.sources.scratch import materialize

_MAX_PIVOT_COLUMNS = 10_000


def severity_counts(graph: Graph) -> DataFrame:
    """Return bar chart data: ``position, severity, count`` in ascending order of severity, including zero counts."""
    counts = path_counts(graph, "severity")
    zero_counts = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(SEVERITIES))).alias("severity"), F.lit(0).alias("count")
    )
    position = F.array_position(F.lit(list(SEVERITIES)), F.col("severity")).cast("int")
    return (
        counts.unionByName(zero_counts)
        .groupBy(position.alias("position"), "severity")
        .agg(F.sum("count").alias("count"))
        .where("position > 0")
        .orderBy("position")
    )


def daily_alert_trend(graph: Graph) -> DataFrame:
    """Return line chart data: ``date, count`` for each day with at least one path."""
    return path_counts(graph, F.to_date("created_at").alias("date")).where(
        "date IS NOT NULL"
    )


def heatmap_cells(graph: Graph) -> DataFrame:
    """Return ``merchant, location, alert_count`` for each cell with a path, counting only paths with a severity."""
    counts = path_counts(
        graph, "merchant", "location", F.isnotnull("severity").alias("rated")
    )
    cells = counts.where("merchant IS NOT NULL AND location IS NOT NULL").groupBy(
        "merchant", "location"
    )
    return cells.agg(F.expr("sum(if(rated, count, 0)) AS alert_count"))


def merchant_location_grid(graph: Graph) -> DataFrame:
    """Return the heatmap in long format, with one row per merchant and location and empty cells filled with 0.

    The cross product is built by joining on a location index, so neither dimension is collected or broadcast in full.
    """
    cells = materialize(heatmap_cells(graph))
    locations = (
        cells.select("location")
        .distinct()
        .withColumn("draw", draw(0, "grid", "location"))
    )
    locations, num_locations = assign_row_numbers(
        slice_by_uniform_position(locations, "draw"), ["draw", "location"], "column"
    )
    location_index = F.explode(
        F.sequence(F.lit(0), F.lit(max(num_locations - 1, 0)))
    ).alias("column")
    grid = (
        cells.select("merchant")
        .distinct()
        .select("merchant", location_index)
        .join(locations, "column")
    )
    return (
        grid.join(cells, ["merchant", "location"], "left")
        .select(*cells.columns)
        .fillna({"alert_count": 0})
    )


def merchant_location_matrix(
    graph: Graph, locations: list[str] | None = None
) -> DataFrame:
    """Pivot the heatmap to wide format for plotting, with one row per merchant and one column per location.

    Column names can't be blank or differ only in case, so such location names get a numeric suffix.
    """
    cells = materialize(heatmap_cells(graph))
    if locations is None:
        locations = sorted(
            name
            for (name,) in cells.select("location")
            .distinct()
            .take(_MAX_PIVOT_COLUMNS + 1)
        )
    if len(locations) > _MAX_PIVOT_COLUMNS:
        raise ValueError(
            f"more than {_MAX_PIVOT_COLUMNS} locations don't make a table; use merchant_location_grid"
        )
    location_index = F.array_position(
        F.lit(locations).cast("array<string>"), F.col("location")
    )
    by_merchant = cells.withColumn("column", location_index).groupBy("merchant")
    pivoted = (
        by_merchant.pivot("column", list(range(len(locations) + 1)))
        .sum("alert_count")
        .drop("0")
        .fillna(0)
    )
    return pivoted.toDF(*_unique_column_names(["merchant", *locations]))


def _unique_column_names(raw_names: list[str]) -> list[str]:
    used_names = {"": ""}
    for raw_name in raw_names:
        sanitized = raw_name.replace("`", "'")
        candidates = chain(
            [sanitized], (f"{sanitized}#{suffix}" for suffix in count(2))
        )
        name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names[name.casefold()] = name
    return list(used_names.values())[1:]
