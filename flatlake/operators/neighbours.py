"""Exact k-nearest-neighbour search in up to five dimensions, without a cross join.

1. Points with identical coordinates are deduplicated into one site, so duplicates add no search cost.
2. Sites that are adjacent on a Z-order curve are usually close, which gives each site a search radius
   guaranteed to contain enough neighbours. A second, shifted curve tightens the radii at the first curve's
   discontinuities.
3. Each site searches its radius on a grid with a similar cell size, so both dense and sparse regions
   produce few candidates. Few sites search the finest and coarsest grids. Those searches are broadcast,
   so sites are shuffled only for the heavily used grid levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.frames import sum_of
from flatlake.functions.numbers import clamp
from flatlake.operators.ordering import top_n_per_group
from flatlake.operators.skew import salted_join
from flatlake.storage import materialize

# Sites scanned in each direction along the curve to bound the radius. A larger window only tightens the radii.
Z_ORDER_WINDOW = 48

# Position of the data's centre on each curve. Thirds avoid the large discontinuities at halves and quarters.
Z_ORDER_CENTRES = (1 / 3, 2 / 3)

# Maximum number of sites whose search cells are broadcast. Each site covers up to two cells per axis.
BROADCAST_SITES = 20_000

# Cells are 2 ** level wide, with at most 2,001 levels. The top level is a single cell containing every site.
MAX_GRID_LEVEL = 1000


def find_nearest_neighbours(
    points: DataFrame, id_column: str, axes: Sequence[str], count: int
) -> DataFrame:
    """Return each point's ``count`` nearest neighbours as ``neighbour_rank``, ``neighbour_id`` and ``distance``."""
    points = materialize(points.select(F.col(id_column).alias("id"), *axes))
    sites = materialize(
        _with_radius(
            _group_by_position(points, axes, count),
            axes,
            count,
            _estimate_extent(points, axes),
        )
    )
    # Keep one extra candidate, because a site's list may include the query point itself.
    nearest_by_site = (
        top_n_per_group(
            _find_candidates(sites, axes),
            count + 1,
            "rank",
            axes,
            ["distance", "neighbour_id"],
        )
        .groupBy(*axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate.neighbour_id != F.col("id")),
        1,
        count,
    )
    return (
        salted_join(points, nearest_by_site, axes, spread_by="id")
        .select("id", F.posexplode(neighbours).alias("index", "other"))
        .select(
            F.col("id").alias(id_column),
            (F.col("index") + 1).alias("neighbour_rank"),
            "other.neighbour_id",
            "other.distance",
        )
    )


def _group_by_position(points: DataFrame, axes: Sequence[str], count: int) -> DataFrame:
    """Group points by coordinates, keeping the lowest ``count + 1`` IDs, which is all that any result needs."""
    top_points = top_n_per_group(points, count + 1, "rank", axes, ["id"])
    return top_points.groupBy(*axes).agg(F.collect_list("id").alias("ids"))


def _estimate_extent(
    points: DataFrame, axes: Sequence[str]
) -> list[tuple[float, float]]:
    """Estimate the centre and half-width of the data on each axis, ignoring extreme outliers."""
    bounds = [
        quantiles or [0.0, 0.0]
        for quantiles in points.approxQuantile(list(axes), [0.01, 0.99], 0.005)
    ]
    half_width = 4 * max(high - low for low, high in bounds) or 1.0
    return [((low + high) / 2, half_width) for low, high in bounds]


def _encode_z_order(scaled_coords: Sequence[Column]) -> list[Column]:
    """Encode coordinates in [0, 1) as a coarse Z-order key, plus a fine key that orders dense clusters."""
    bits = min(62 // len(scaled_coords), 24)

    def interleave_bits(precision: int) -> Column:
        quantized = [F.floor(coord * 2**precision) % 2**bits for coord in scaled_coords]
        # Parsing binary digits in a higher base spreads them out, leaving room for the other axes' bits.
        dilated = [
            F.conv(F.bin(coord), 2 ** len(scaled_coords), 10).cast("bigint")
            for coord in quantized
        ]
        return sum_of(
            F.shiftleft(axis_bits, index) for index, axis_bits in enumerate(dilated)
        )

    return [
        interleave_bits(bits).alias("coarse"),
        interleave_bits(2 * bits).alias("fine"),
    ]


def _with_radius(
    sites: DataFrame, axes: Sequence[str], count: int, extent: list[tuple[float, float]]
) -> DataFrame:
    sites = sites.withColumn("radius", F.lit(math.inf))
    for offset in Z_ORDER_CENTRES:
        scaled_coords = [
            clamp(
                (F.col(axis) - centre) / (2 * half_width) + offset,
                0.0,
                math.nextafter(1, 0),
            )
            for axis, (centre, half_width) in zip(axes, extent, strict=True)
        ]
        z_ordered = sites.select("*", *_encode_z_order(scaled_coords)).orderBy(
            "coarse", "fine", *axes
        )
        measure_radii = partial(_measure_radii, axes=list(axes), count=count)
        sites = z_ordered.select(*sites.columns).mapInArrow(measure_radii, sites.schema)
    level = F.floor(F.log2("radius") + 1 + 1e-9)
    return sites.withColumn(
        "level", clamp(level, -MAX_GRID_LEVEL, MAX_GRID_LEVEL).cast("int")
    )


def _measure_radii(
    batches: Iterator[pa.RecordBatch], axes: list[str], count: int
) -> Iterator[pa.RecordBatch]:
    """Cap each site's radius at the distance to the ``count``-th nearest site in its Z-order window."""
    window_size = max(Z_ORDER_WINDOW, count)
    positions = np.empty((0, len(axes)))
    for batch in batches:
        # Overlap with the previous batch so that a short final batch still has enough neighbours.
        overlap = positions[-window_size:]
        positions = np.vstack(
            [overlap, np.column_stack([batch.column(axis).to_numpy() for axis in axes])]
        )
        sq_distances = np.full((2 * window_size, len(positions)), np.inf)
        for lag in range(1, min(window_size + 1, len(positions))):
            lag_sq_distances = np.square(positions[lag:] - positions[:-lag]).sum(axis=1)
            sq_distances[2 * lag - 2, lag:] = sq_distances[2 * lag - 1, :-lag] = (
                lag_sq_distances
            )
        radii = np.sqrt(
            np.partition(sq_distances, count - 1, axis=0)[count - 1, len(overlap) :]
        )
        # The tolerance stops floating-point rounding from excluding a neighbour exactly on the boundary.
        updated_radii = np.fmin(batch.column("radius").to_numpy(), radii * (1 + 1e-9))
        yield batch.drop_columns("radius").append_column(
            "radius", pa.array(updated_radii)
        )


def _cell_index(position: Column) -> Column:
    return F.when(
        F.col("level") < MAX_GRID_LEVEL, F.floor(position / F.pow(F.lit(2.0), "level"))
    ).otherwise(0)


def _find_candidates(sites: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return the points within each site's radius, including the site's own points."""
    level_counts = sorted(
        sites.groupBy("level").count().collect(), key=lambda row: row["count"]
    )
    n_broadcast = sum(
        total <= BROADCAST_SITES
        for total in accumulate(row["count"] for row in level_counts)
    )
    broadcast_levels = [row.level for row in level_counts[:n_broadcast]]
    shuffle_levels = [row.level for row in level_counts[n_broadcast:]]
    pairs = _assign_grid_cells(sites, axes, broadcast_levels).join(
        F.broadcast(_explode_search_cells(sites, axes, broadcast_levels)), "cell"
    )
    if shuffle_levels:
        pairs = pairs.unionByName(
            salted_join(
                _assign_grid_cells(sites, axes, shuffle_levels),
                _explode_search_cells(sites, axes, shuffle_levels),
                ["cell"],
                "ids",
            )
        )
    deltas = [F.col(axis) - F.col(f"{axis}_other") for axis in axes]
    distance = F.sqrt(sum_of(delta * delta for delta in deltas))
    return (
        pairs.withColumn("distance", F.nanvl(distance, F.lit(math.inf)))
        .filter(F.col("distance") <= F.col("radius"))
        .select(*axes, "distance", F.explode("ids").alias("neighbour_id"))
    )


def _explode_search_cells(
    sites: DataFrame, axes: Sequence[str], levels: list[int]
) -> DataFrame:
    """Explode each site at one of ``levels`` into one row per ``cell`` that its search radius overlaps."""
    searches = sites.filter(F.col("level").isin(levels))
    for axis in axes:
        cell_indices = F.array(
            *(_cell_index(F.col(axis) + sign * F.col("radius")) for sign in (-1, 0, 1))
        )
        searches = searches.withColumn(
            f"{axis}_cell", F.explode(F.array_distinct(cell_indices))
        )
    return searches.select(
        F.xxhash64("level", *(f"{axis}_cell" for axis in axes)).alias("cell"),
        *axes,
        "radius",
    )


def _assign_grid_cells(
    sites: DataFrame, axes: Sequence[str], levels: list[int]
) -> DataFrame:
    """Assign every site to its grid ``cell`` at each of ``levels``."""
    return sites.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).select(
        F.xxhash64("level", *(_cell_index(F.col(axis)) for axis in axes)).alias("cell"),
        *(F.col(axis).alias(f"{axis}_other") for axis in axes),
        "ids",
    )
