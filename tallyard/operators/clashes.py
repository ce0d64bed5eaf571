"""Count overlapping time spans within a spatial radius, without enumerating all pairs.

Spans are ordered by start and id. Two overlap if the later one starts by the time the earlier one
ends, so each span is both a *member*, an indexed point in space and time, and a *probe*, a range
query for later members within its radius and duration. Each overlap is found exactly once.

Members are bucketed into grid cubes, and dense cubes are split, by time or by space, into a tree of
bounding boxes. A probe that fully covers a box adds the box's size to its own count, and each member
adds the number of such probes to its count. A probe only descends into boxes it partially covers,
and is only compared with individual members in small leaves. So ``n`` spans at one location cost
``n log n``, even if all of them overlap.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.geo import (
    AXES,
    chord_length,
    is_valid_coordinate,
    km_to_chord,
    unit_vector,
    vector,
)
from tallyard.operators.proximity import (
    CUBE_COLUMNS,
    explode_neighbour_cubes,
    with_grid_cube,
)
from tallyard.operators.skew import Lookup, salted_join
from tallyard.workspace import stage_to_parquet

LEAF_SIZE = 128

_TIME_SPLITS = 16
_AXIS_SPLITS = 3
_SPAN_COLUMNS = ["id", "point", "start", "end"]


def count_overlaps(
    spans: DataFrame,
    id_col: str,
    latlng: tuple[str, str],
    period_cols: tuple[str, str],
    radius_km: float,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each span's overlap count (``clash_count``) and lowest match id (``first_clash_id``).

    Two spans overlap if neither ends before the other starts and they are at most ``radius_km``
    apart. ``id_col`` must hold unique integers. Spans with invalid coordinates, a null timestamp or
    an end before their start are dropped. ``leaf_size`` limits how many members a probe is compared
    with in one box, and does not affect the result.
    """
    if radius_km < 0 or leaf_size < 1:
        raise ValueError(
            "the radius cannot be negative, and a leaf must have room for a span"
        )
    radius, (start, end) = km_to_chord(radius_km), map(F.col, period_cols)
    valid_spans = spans.filter(is_valid_coordinate(*latlng) & (end >= start))
    points = stage_to_parquet(
        valid_spans.select(id_col, unit_vector(*latlng), start, end).toDF(
            *_SPAN_COLUMNS
        )
    )

    cube_key = F.concat_ws("/", *CUBE_COLUMNS).alias("box")
    members = with_grid_cube(points, "point", radius).select(*_SPAN_COLUMNS, cube_key)
    probes = explode_neighbour_cubes(points, "point", radius).select(
        *_SPAN_COLUMNS, cube_key
    )
    is_leaf = F.col("size") <= leaf_size
    parent = F.col("box").alias("parent")
    boxes = Lookup(_compute_bounding_boxes(members, "box").filter(~is_leaf), ["box"])
    leaf_members = [boxes.attach(members, "left_anti").select(*_SPAN_COLUMNS, "box")]
    leaf_probes = [probes]
    partial_counts = [points.select("id", F.lit(0), F.lit(None))]
    while not boxes.table.isEmpty():
        box_overlaps = stage_to_parquet(
            _classify_box_overlaps(boxes.attach(probes), radius)
        )
        probed_members = stage_to_parquet(
            _split_boxes(members, boxes.table, box_overlaps)
        )
        partial_counts.append(
            box_overlaps.filter(_covers_box()).select("id", "size", "least_id")
        )
        partial_counts.append(
            probed_members.select("id", "whole_visits", "least_visitor")
        )
        partial_overlaps = box_overlaps.filter(~_covers_box())
        leaf_members.append(
            probed_members.filter(is_leaf).select(*_SPAN_COLUMNS, "box")
        )
        leaf_probes.append(
            partial_overlaps.filter(is_leaf).select(*_SPAN_COLUMNS, "box")
        )
        members = probed_members.filter(~is_leaf).select(
            *_SPAN_COLUMNS, parent, F.col("part").alias("box")
        )
        probes = partial_overlaps.filter(~is_leaf).select(*_SPAN_COLUMNS, parent)
        boxes = Lookup(_compute_bounding_boxes(members, "parent", "box"), ["parent"])

    partial_counts.append(
        _match_leaf_members(_union(leaf_probes), _union(leaf_members), radius)
    )
    return (
        _union(partial_counts)
        .toDF(id_col, "count", "least")
        .groupBy(id_col)
        .agg(
            F.sum("count").alias("clash_count"), F.min("least").alias("first_clash_id")
        )
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _sort_key() -> Column:
    return F.struct("start", "id")


def _covers_box() -> Column:
    return ~F.col("cuts_place") & ~F.col("cuts_time")


def _compute_bounding_boxes(members: DataFrame, *keys: str) -> DataFrame:
    def compute_corner(agg_func) -> Column:
        return vector(*(agg_func(F.col("point")[axis]) for axis in AXES))

    return members.groupBy(*keys).agg(
        F.count("*").alias("size"),
        compute_corner(F.min).alias("low"),
        compute_corner(F.max).alias("high"),
        F.min("start").alias("earliest"),
        F.max("start").alias("latest"),
        F.min("id").alias("least_id"),
        F.max("id").alias("greatest_id"),
    )


def _classify_box_overlaps(candidates: DataFrame, radius: float) -> DataFrame:
    """Drop disjoint probe-box pairs and flag partial coverage in space or time on the rest."""
    axis_bounds = [
        (F.col("point")[axis], F.col("low")[axis], F.col("high")[axis]) for axis in AXES
    ]
    nearest = vector(
        *(F.least(F.greatest(coord, low), high) for coord, low, high in axis_bounds)
    )
    farthest = vector(
        *(
            F.when(coord - low > high - coord, low).otherwise(high)
            for coord, low, high in axis_bounds
        )
    )
    min_key = F.struct(F.col("earliest").alias("start"), F.col("least_id").alias("id"))
    max_key = F.struct(F.col("latest").alias("start"), F.col("greatest_id").alias("id"))
    overlaps_in_time = (_sort_key() < max_key) & (F.col("earliest") <= F.col("end"))
    return candidates.filter(
        overlaps_in_time & (chord_length("point", nearest) <= radius)
    ).select(
        *_SPAN_COLUMNS,
        "box",
        "size",
        "least_id",
        (chord_length("point", farthest) > radius).alias("cuts_place"),
        ((min_key <= _sort_key()) | (F.col("end") < F.col("latest"))).alias(
            "cuts_time"
        ),
    )


def _split_boxes(
    members: DataFrame, boxes: DataFrame, box_overlaps: DataFrame
) -> DataFrame:
    """Return the members of probed boxes with their child box (``part``) and full-coverage stats.

    Each box is split by space or time, whichever has more partial overlaps. If all of a box's start
    times are equal, a time split uses the id instead.
    """
    box_stats = box_overlaps.groupBy("box").agg(
        F.count_if(_covers_box()).alias("whole_visits"),
        F.min(F.when(_covers_box(), F.col("id"))).alias("least_visitor"),
        (F.count_if("cuts_place") > F.count_if("cuts_time")).alias("by_place"),
    )

    def get_bucket(offset: Column, extent: Column, num_buckets: int) -> Column:
        return F.when(
            extent > 0,
            F.least(F.floor(offset / extent * num_buckets), F.lit(num_buckets - 1)),
        )

    def get_axis_bucket(axis: str) -> Column:
        coord, low, high = (F.col(name)[axis] for name in ("point", "low", "high"))
        return get_bucket(coord - low, high - low, _AXIS_SPLITS)

    time_offsets = [
        (F.col(name) - F.col("earliest")).cast("decimal(20, 6)")
        for name in ("start", "latest")
    ]
    id_offsets = [
        F.col(name).cast("decimal(20)") - F.col("least_id")
        for name in ("id", "greatest_id")
    ]
    time_bucket = F.coalesce(
        get_bucket(*time_offsets, _TIME_SPLITS), get_bucket(*id_offsets, _TIME_SPLITS)
    ).cast("string")
    bucket = F.when(
        F.col("by_place"), F.concat_ws("", *map(get_axis_bucket, AXES))
    ).otherwise(time_bucket)
    return (
        Lookup(boxes.join(box_stats, "box"), ["box"])
        .attach(members.select(*_SPAN_COLUMNS, "box"))
        .select(
            *_SPAN_COLUMNS,
            "box",
            "size",
            F.concat_ws("/", "box", bucket).alias("part"),
            "whole_visits",
            "least_visitor",
        )
    )


def _match_leaf_members(
    probes: DataFrame, leaf_members: DataFrame, radius: float
) -> DataFrame:
    """Join probes to leaf members and emit a count of 1 for both spans of each overlapping pair."""
    members = leaf_members.select(
        "box", _sort_key().alias("member"), F.col("point").alias("place")
    )
    overlaps_in_time = (_sort_key() < F.col("member")) & (
        F.col("member.start") <= F.col("end")
    )
    within_radius = chord_length("point", "place") <= radius
    id_pair = F.col("id"), F.col("member.id")
    symmetric_pairs = (
        F.struct(a.alias("id"), b.alias("other"))
        for a, b in (id_pair, reversed(id_pair))
    )
    return (
        salted_join(probes, members, ["box"])
        .filter(overlaps_in_time & within_radius)
        .select(F.inline(F.array(*symmetric_pairs)))
        .select("id", F.lit(1), "other")
    )
