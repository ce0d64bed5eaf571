"""Exact nearest-site search on the globe, implemented as an equi-join.

Space is partitioned into an octree of cubes, each holding only the sites that can be nearest to
some point in it (the filtering rule of Kanungo et al., "An efficient k-means clustering algorithm",
2002). A cube with too many candidates is split into octants. Each point is then joined to the leaf
cube that contains it and compared with a few sites, regardless of local site density. The index
depends only on the sites, so it is built once for any number of points.
"""

import math
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.geo import (
    AXES,
    chord_to_km,
    dot,
    is_valid_coordinate,
    unit_vector,
    vector,
)
from tallyard.operators.columns import with_non_inlined_column
from tallyard.operators.kernels import cut_to_leaves
from tallyard.operators.skew import Lookup, ensure_parallelism
from tallyard.session import shuffle_partitions
from tallyard.workspace import stage_to_parquet

# Cubes at this depth are 50 m wide and are not split further, however many sites they hold.
MAX_DEPTH = 18
# A cube with at most this many candidate sites is a leaf. From about 14, the code generated to
# compare them is too long for the JVM to compile.
LEAF_SITES = 10
# A single task processes a cube of up to this many candidates. Larger ones are first split by joins.
MAX_TASK_SITES = 50_000

# Chord lengths this close, under a thousandth of a millimetre on the ground, count as a tie.
_TIE_TOLERANCE = 1e-14
# Prevents rounding errors from pruning a tied site.
_PRUNING_TOLERANCE = 10 * _TIE_TOLERANCE
_NO_CUBE_KEY = -1

_LEAF_SCHEMA = "depth int, centre struct<x:double,y:double,z:double>, ids array<{}>, spots array<double>"
_CHORD_TO_SITE = """sqrt(
    pow(get(_spots, 3 * {0}) - _x, 2)
    + pow(get(_spots, 3 * {0} + 1) - _y, 2)
    + pow(get(_spots, 3 * {0} + 2) - _z, 2))"""


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    point_latlng: tuple[str, str],
    site_latlng: tuple[str, str],
    distance_col: str = "distance_km",
) -> DataFrame:
    """Add the nearest site's id and great-circle distance to each point."""
    return SiteIndex(sites, site_id_col, site_latlng).assign(
        points, point_latlng, distance_col
    )


class SiteIndex:
    """Spatial index of the ``sites`` with valid coordinates, for repeated nearest-site lookups."""

    def __init__(
        self,
        sites: DataFrame,
        site_id_col: str,
        latlng: tuple[str, str],
        max_task_sites: int = MAX_TASK_SITES,
    ):
        site_vector = unit_vector(*latlng)
        candidates = (
            sites.filter(is_valid_coordinate(*latlng))
            .groupBy(*latlng)
            .agg(F.min(site_id_col).alias("id"))
            .select(
                F.lit(0).alias("depth"),
                vector(F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("centre"),
                F.struct("id", *(site_vector[axis].alias(axis) for axis in AXES)).alias(
                    "site"
                ),
            )
        )
        if sites.count() > max_task_sites:
            split_df = _split_dense_cubes(candidates, max_task_sites)
            # Spark would coalesce these small partitions, but each cube is expensive to process.
            candidates = split_df.repartition(
                shuffle_partitions(sites.sparkSession), "centre"
            )
        cubes = candidates.groupBy("depth", "centre").agg(
            F.sort_array(F.collect_list("site")).alias("sites")
        )
        build_leaves = partial(
            cut_to_leaves,
            leaf_sites=LEAF_SITES,
            max_depth=MAX_DEPTH,
            slack=_PRUNING_TOLERANCE,
        )
        mask = F.lit([_depth_mask(depth) for depth in range(MAX_DEPTH + 1)])[
            F.col("depth")
        ]
        id_type = sites.schema[site_id_col].dataType.simpleString()
        leaves = cubes.mapInArrow(build_leaves, _LEAF_SCHEMA.format(id_type)).select(
            _encode_grid_address(F.col("centre")).bitwiseAND(mask).alias("_cube"),
            *(F.col(name).alias(f"_{name}") for name in ("depth", "ids", "spots")),
        )
        # Points with no cube match this sentinel row, so the inner join keeps them.
        sentinel_df = sites.sparkSession.range(
            _NO_CUBE_KEY, _NO_CUBE_KEY + 1, numPartitions=1
        ).toDF("_cube")

        self._site_id = site_id_col
        self._leaves = Lookup(
            leaves.unionByName(sentinel_df, allowMissingColumns=True), ["_cube"]
        )
        self._depths, self._widest = self._leaves.table.agg(
            F.sort_array(F.collect_set("_depth")), F.max(F.array_size("_ids"))
        ).first()

    def assign(
        self,
        points: DataFrame,
        latlng: tuple[str, str],
        distance_col: str = "distance_km",
    ) -> DataFrame:
        """Add the nearest site's id and distance to each point. Ties are broken by lowest id.

        Both are null if the point has invalid coordinates or the index is empty.
        """
        is_searchable = is_valid_coordinate(*latlng) & F.lit(bool(self._depths))
        address = F.when(
            is_searchable, _encode_grid_address(F.col("_point"))
        ).otherwise(_NO_CUBE_KEY)
        depth_masks = F.lit([_depth_mask(depth) for depth in self._depths])
        masks = F.when(is_searchable, depth_masks).otherwise(F.lit([_NO_CUBE_KEY]))
        # Probe the point's cube at every depth in the index. Exactly one of them is a leaf.
        probes = (
            points.withColumn("_point", unit_vector(*latlng))
            .withColumns({f"_{axis}": F.zeroifnull(f"_point.{axis}") for axis in AXES})
            .withColumn("_address", address)
            .withColumn("_mask", F.explode(masks))
            .withColumn("_cube", F.col("_address").bitwiseAND(F.col("_mask")))
        )
        nearest_flags = self._for_each_site(
            f"_chords[{{0}}] <= _least + {_TIE_TOLERANCE}"
        )
        nearest_id = F.get(
            "_ids", (F.array_position(nearest_flags, True) - 1).cast("int")
        )
        nearest_site = F.struct(
            nearest_id.alias(self._site_id), chord_to_km("_least").alias(distance_col)
        )
        distances_df = (
            self._leaves.attach(probes)
            .withColumn("_chords", self._for_each_site(_CHORD_TO_SITE))
            .withColumn("_least", F.array_min("_chords"))
        )
        return with_non_inlined_column(distances_df, "_found", nearest_site).select(
            *points.columns, "_found.*"
        )

    def _for_each_site(self, template: str) -> Column:
        """Build an array by evaluating the SQL ``template`` for each site in a leaf.

        Unrolled when all leaves are small, because ``transform`` does not support code generation.
        """
        if self._widest and self._widest <= LEAF_SITES:
            return F.expr(
                f"array({', '.join(map(template.format, range(self._widest)))})"
            )
        return F.expr(f"transform(_ids, (id, place) -> {template.format('place')})")


def _encode_grid_address(point: Column) -> Column:
    """Pack the point's three indices in the finest grid into a long, below an all-ones depth field."""
    address = F.lit(0xFF).cast("long")
    for axis in AXES:
        grid_index = F.least(
            F.floor((point[axis] + 1) * 2 ** (MAX_DEPTH - 1)), F.lit(2**MAX_DEPTH - 1)
        )
        address = F.shiftleft(address, MAX_DEPTH) + grid_index
    return address


def _depth_mask(depth: int) -> int:
    """Return the bitmask that converts a grid address to its cube key at ``depth``."""
    mask = depth
    for _ in AXES:
        mask = mask << MAX_DEPTH | 2**MAX_DEPTH - 2 ** (MAX_DEPTH - depth)
    return mask


def _split_dense_cubes(candidates: DataFrame, max_sites: int) -> DataFrame:
    """Split cubes, stored as one row per candidate site, until each has at most ``max_sites``."""
    site, centre, anchor, octant = map(F.col, ("site", "centre", "anchor", "side"))
    octants = F.array(
        *(vector(*map(F.lit, signs)) for signs in product((-1, 1), repeat=3))
    )
    nearest_to_centre = vector(
        *(F.max_by(site[axis], dot(site, centre)) for axis in AXES)
    )
    dot_gap = dot(anchor, centre) - dot(site, centre)
    l1_distance = sum(F.abs(site[axis] - anchor[axis]) for axis in AXES)

    level_df, completed_dfs = (
        candidates.withColumn("cube", _encode_grid_address(centre)),
        [],
    )
    for depth in range(1, MAX_DEPTH + 1):
        level_df = stage_to_parquet(level_df.select("cube", *candidates.columns))
        dense_cubes = Lookup(
            level_df.groupBy("cube").count().filter(F.col("count") > max_sites),
            ["cube"],
        )
        if dense_cubes.table.isEmpty():
            break
        completed_dfs.append(dense_cubes.attach(level_df, "left_anti"))

        half_edge = 0.5**depth
        children = (
            dense_cubes.attach(ensure_parallelism(level_df))
            .withColumns({"depth": F.lit(depth), "side": F.explode(octants)})
            .withColumn(
                "centre",
                vector(*(centre[axis] + octant[axis] * half_edge for axis in AXES)),
            )
            .filter(
                F.abs(F.sqrt(dot(centre, centre)) - 1)
                <= half_edge * math.sqrt(3) + _PRUNING_TOLERANCE
            )
            .withColumn("cube", _encode_grid_address(centre))
        )
        anchors = Lookup(
            children.groupBy("cube").agg(nearest_to_centre.alias("anchor")), ["cube"]
        )
        level_df = anchors.attach(children).filter(
            dot_gap <= l1_distance * half_edge + _PRUNING_TOLERANCE
        )
    dfs = (df.select(*candidates.columns) for df in (*completed_dfs, level_df))
    return reduce(DataFrame.union, dfs)
