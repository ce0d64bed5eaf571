"""NumPy kernel for building the nearest-site index, run on inputs already size-limited by Spark.

The module is pickled by value with the task, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sites in a dense line cannot be pruned along a band around the whole globe. Splitting stops once
# the pending cubes exceed this many candidates: lookups there compare more sites but remain exact.
MAX_OPEN_CANDIDATES = 1_000_000


def cut_to_leaves(
    batches: Iterable[pa.RecordBatch], leaf_sites: int, max_depth: int, slack: float
) -> Iterator[pa.RecordBatch]:
    """Split ``(depth, centre, sites)`` cubes into octants until each has at most ``leaf_sites``.

    Yields ``(depth, centre, ids, spots)`` batches, where ``spots`` holds three coordinates per id.
    """
    for batch in batches:
        for depth, centre, sites in zip(*batch.columns):
            depth, sites = depth.as_py(), sites.values
            coords = np.stack([sites.field(axis) for axis in "xyz"])
            centres = np.array([[centre[axis].as_py()] for axis in "xyz"])
            # ``site_indices`` concatenates each cube's sites; ``sizes`` holds the count per cube.
            site_indices = np.arange(len(sites))
            sizes = np.array([len(sites)])
            while True:
                limit_reached = (
                    depth == max_depth or len(site_indices) > MAX_OPEN_CANDIDATES
                )
                is_leaf = (sizes <= leaf_sites) | limit_reached
                yield _leaf_batch(
                    depth,
                    sites.field("id"),
                    coords,
                    *_select_cubes(is_leaf, centres, site_indices, sizes),
                )
                if is_leaf.all():
                    break
                depth += 1
                children = _split_into_octants(
                    *_select_cubes(~is_leaf, centres, site_indices, sizes),
                    0.5**depth,
                    slack,
                )
                centres, site_indices, sizes = _prune_dominated_sites(
                    coords, *children, 0.5**depth, slack
                )


def _select_cubes(mask, centres, site_indices, sizes):
    return centres[:, mask], site_indices[np.repeat(mask, sizes)], sizes[mask]


def _split_into_octants(centres, site_indices, sizes, half_edge, slack):
    """Return the child cubes that may intersect the unit sphere, each with its parent's sites."""
    offsets = half_edge * np.array(list(product((-1, 1), repeat=3)))
    centres = np.hstack([centres + offset[:, None] for offset in offsets])
    on_sphere = (
        np.abs(np.linalg.norm(centres, axis=0) - 1) <= half_edge * np.sqrt(3) + slack
    )
    return _select_cubes(
        on_sphere, centres, np.tile(site_indices, 8), np.tile(sizes, 8)
    )


def _prune_dominated_sites(coords, centres, site_indices, sizes, half_edge, slack):
    """Drop sites that are farther than the cube's anchor from every point in the cube.

    The anchor is the site nearest to the cube's centre.
    """
    cube_indices = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.cumsum(sizes) - sizes
    candidates = coords.take(site_indices, axis=1)
    dot_products = (candidates * np.repeat(centres, sizes, axis=1)).sum(axis=0)
    dot_gap = np.maximum.reduceat(dot_products, offsets)[cube_indices] - dot_products
    anchors = np.empty_like(centres)
    anchors[:, cube_indices[dot_gap == 0]] = candidates[:, dot_gap == 0]
    max_gain = half_edge * np.abs(candidates - np.repeat(anchors, sizes, axis=1)).sum(
        axis=0
    )
    keep_mask = dot_gap <= max_gain + slack
    return centres, site_indices[keep_mask], np.bincount(cube_indices[keep_mask])


def _leaf_batch(depth, ids, coords, centres, site_indices, sizes):
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.record_batch(
        {
            "depth": pa.array(np.full(len(sizes), depth), pa.int32()),
            "centre": pa.StructArray.from_arrays(list(centres), names=list("xyz")),
            "ids": pa.ListArray.from_arrays(offsets, ids.take(site_indices)),
            "spots": pa.ListArray.from_arrays(
                3 * offsets, coords.T[site_indices].ravel()
            ),
        }
    )
