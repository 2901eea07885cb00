"""Straight tracks on a grid: which cells does the line from a begin to an end point cross?

All arithmetic is on whole numbers, so a line that runs exactly through a corner or along an
edge falls into the right cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _floor(a: Column, b: Column) -> Column:
    """``a / b`` rounded down, for whole numbers and positive ``b``."""
    return F.call_function("div", a - F.pmod(a, b), b)


def crossed_cells(begin: tuple[Column, Column], end: tuple[Column, Column], size: int) -> Column:
    """The grid cells that hold a point of the line, both ends included, as an array of structs ``row, col``.

    Points are whole numbers.  Cell (r, c) covers ``size * r <= x < size * (r + 1)`` and likewise for y.  The line is followed from
    smaller to larger x.  In each row of cells it enters and leaves at fractions with the denominator ``x1 - x0``; the columns between these two are crossed.
    """
    turned = end[0] < begin[0]
    (x0, y0), (x1, y1) = ((F.when(turned, b).otherwise(a) for a, b in zip(*pair)) for pair in ((begin, end), (end, begin)))
    side, dx, dy = F.lit(size).cast("bigint"), x1 - x0, y1 - y0
    width = F.greatest(dx, F.lit(1))  # a line along a row has no slope to follow

    def in_row(row: Column) -> Column:
        enters, next_row = F.greatest(x0, row * side), (row + 1) * side
        leaves = F.least(x1, next_row)
        at = lambda x: F.when(dx == 0, F.when(x == enters, F.least(y0, y1))).otherwise(y0 * width + (x - x0) * dy)
        top = F.when(dx == 0, F.greatest(y0, y1)).otherwise(at(leaves))
        # Upper edges belong to the next row, so a rising line that leaves through one stops short of that point.
        rising = F.greatest(_floor(at(enters), side * width), _floor(top - F.when(next_row <= x1, 1).otherwise(0), side * width))
        falls = (dy < 0) & (dx > 0)
        low = F.when(falls, _floor(at(leaves), side * width)).otherwise(_floor(at(enters), side * width))
        high = F.when(falls, _floor(at(enters), side * width)).otherwise(rising)
        return F.transform(F.sequence(low, high), lambda col: F.struct(row.alias("row"), col.alias("col")))

    return F.flatten(F.transform(F.sequence(_floor(x0, side), _floor(x1, side)), in_row))


def cells_on_tracks(tracks: DataFrame, size: int, rating: str = "f_scale", lat: str = "latitude", lon: str = "longitude",
                    lat_end: str = "latitude_end", lon_end: str = "longitude_end") -> DataFrame:
    """Per crossed cell: its lower edges ``cell_lat, cell_lon``, the number of tracks and the highest rating.

    Coordinates are whole table units; fractions of a unit are rounded.  A point is unknown if one of its coordinates is null or 0.  Tracks without a
    known begin point are left out; without a known end they are the begin point alone.
    """
    begin = [F.round(F.col(c)).cast("bigint") for c in (lat, lon)]
    known = lambda a, b: F.coalesce((F.col(a) != 0) & (F.col(b) != 0), F.lit(False))
    end = [F.when(known(lat_end, lon_end), F.round(F.col(c)).cast("bigint")).otherwise(b) for c, b in zip((lat_end, lon_end), begin)]
    points = tracks.where(known(lat, lon)).select(
        F.col(rating).alias("rating"), *[c.alias(n) for c, n in zip((*begin, *end), ("x0", "y0", "x1", "y1"))])
    cells = points.select("rating", F.explode(crossed_cells((F.col("x0"), F.col("y0")), (F.col("x1"), F.col("y1")), size)).alias("cell"))
    return cells.groupBy((F.col("cell.row") * size).alias("cell_lat"), (F.col("cell.col") * size).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n_tracks"), F.max("rating").alias("max_rating"))
