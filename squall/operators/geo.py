"""Dense areas of event reports on a latitude/longitude grid.

Begin points are snapped to grid cells; cells with at least ``min_events``
reports are dense, and dense cells that touch (sharing an edge or a corner)
form one area.  This is density-based clustering on a grid: the cell counts
are one aggregate, and the areas are the connected components of a graph
with one node per dense cell, whose size is bounded by the grid, not by the
number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.graph import connected_components


def located(events: DataFrame, lat: str = "latitude", lon: str = "longitude", scale: float = 100.0) -> DataFrame:
    """Events with a known begin point, in degrees (the feed stores hundredths; 0 is unknown)."""
    return (
        events.where((F.col(lat) != 0) & (F.col(lon) != 0))
        .withColumn("_lat", F.col(lat) / F.lit(scale))
        .withColumn("_lon", F.col(lon) / F.lit(scale))
        .where(F.col("_lat").between(-90, 90) & F.col("_lon").between(-180, 180))
    )


def grid_cells(points: DataFrame, cell_deg: float) -> DataFrame:
    """Reports per grid cell, with the sums needed for the cell's mean point."""
    return points.groupBy(
        F.floor(F.col("_lat") / cell_deg).cast("int").alias("row"),
        F.floor(F.col("_lon") / cell_deg).cast("int").alias("col"),
    ).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("_lat").alias("_slat"),
        F.sum("_lon").alias("_slon"),
    )


def dense_areas(events: DataFrame, cell_deg: float = 1.0, min_events: int = 25) -> DataFrame:
    """One row per dense area: id, cells, reports, mean point and bounding box (degrees)."""
    cells = grid_cells(located(events), cell_deg).where(F.col("n_events") >= min_events)
    cells = cells.withColumn("id", F.format_string("%+06d%+07d", F.col("row"), F.col("col"))).checkpoint()
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                        for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)])
    neighbours = cells.select("id", "row", "col", F.explode(offsets).alias("_o")).select(
        F.col("id").alias("src"),
        (F.col("row") + F.col("_o.dr")).alias("row"),
        (F.col("col") + F.col("_o.dc")).alias("col"),
    )
    edges = neighbours.join(cells.select("row", "col", F.col("id").alias("dst")), ["row", "col"])
    comps = connected_components(cells.select("id"), edges.select("src", "dst"))
    grouped = cells.join(comps, "id").groupBy(F.col("component").alias("area_id")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n_events").alias("n_events"),
        (F.sum("_slat") / F.sum("n_events")).alias("center_lat"),
        (F.sum("_slon") / F.sum("n_events")).alias("center_lon"),
        (F.min("row") * F.lit(cell_deg)).alias("min_lat"),
        ((F.max("row") + 1) * F.lit(cell_deg)).alias("max_lat"),
        (F.min("col") * F.lit(cell_deg)).alias("min_lon"),
        ((F.max("col") + 1) * F.lit(cell_deg)).alias("max_lon"),
    )
    return grouped
