"""Radius search over geocoded company addresses.

Addresses are joined on grid cell, then filtered by exact distance. Distances are rounded to millimetres for every
comparison, and the radius is inclusive. No neighbour is missed, and four optimizations handle skew in dense areas:

- Addresses at the same point share one probe, and the companies there are pre-aggregated wherever that cannot cause
  double counting. A building with a million registered offices reduces to a few rows.
- In a dense cell, neighbouring points are grouped into *blocks*. A block fully inside the search circle contributes a
  single count, and only blocks on the boundary or near the centre are expanded. With n points, each is then compared
  with about n ** (2 / 3) rows.
- Dense cells are also split into tiles, which are distributed across the cluster.
- Matching pairs are aggregated map-side, in the task that produces them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    inline,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmweave.functions.sphere import (
    MARGIN_M,
    bounding_box,
    z_order_index,
    haversine_distance_m,
    box_within_circle,
    may_be_within_radius,
    box_within_distance,
    grid_cell,
    to_cartesian,
    chord_distance_m,
    box_intersects_circle,
    explode_candidate_cells,
)
from firmweave.operators.skew import skew_join, with_position
from firmweave.plans.similar_names import tiled_join
from firmweave.settings import ensure_checkpoint_dir
from firmweave.sources import schemas
from firmweave.sources.versions import get_table_paths

# Maximum number of points per join side in one tile. Cells with more points are searched by block.
MAX_POINTS_PER_TILE = 2048
# Placeholder `millimetres` value for count-only addresses, so they sort after all nearest-neighbour candidates.
NEAREST_SENTINEL = 2**63 - 1


def nearby_companies(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 500,
    tile_points: int = MAX_POINTS_PER_TILE,
) -> DataFrame:
    """Count the other companies and their addresses within the radius of each stored company's geocoded addresses.

    Also returns the nearest such address and its distance, or nulls if there is none. Ties go to the lowest
    ``location_id``.
    """
    locations = read_geocoded_locations(spark, data_dir)
    sites = (
        locations.groupBy("point", "uen")
        .agg(F.min("location_id").alias("location_id"), count("*").alias("locations"))
        .checkpoint()
    )
    pairs = _found_answers(sites, radius_m, tile_points)

    # Per point, shared and co-located companies are grouped by UEN. All other companies form a single group.
    group_uen = when(
        col("is_shared") | (col("other_point") == col("point")), col("uen")
    )
    groups = (
        pairs.groupBy("point", group_uen.alias("named"), "is_shared")
        .agg(
            F.sum("locations").alias("locations"),
            when(col("is_shared"), 1).otherwise(F.sum("companies")).alias("companies"),
            F.min(struct("millimetres", "location_id", "uen", "distance_m")).alias(
                "nearest"
            ),
        )
        .checkpoint()
    )
    totals = (
        groups.groupBy("point")
        .sum("locations", "companies")
        .toDF("point", "all_locations", "companies")
    )
    # Keep the two nearest groups, since at most one is the address's own company.
    # Spark applies this per-point limit within each task.
    two_nearest = (
        groups.withColumn(
            "place", row_number().over(Window.partitionBy("point").orderBy("nearest"))
        )
        .filter(col("place") <= 2)
        .groupBy("point")
        .agg(sort_array(collect_list("nearest")).alias("two_nearest"))
    )
    own_location_counts = (
        groups.filter(col("is_shared"))
        .select("point", "named", "locations")
        .union(sites.select("point", "uen", "locations"))
        .groupBy(struct("point", col("named").alias("uen")).alias("site"))
        .agg(F.max("locations").alias("own_locations"))
    )

    enriched = _merge_join(
        locations, totals.join(two_nearest.hint("merge"), "point"), "point"
    )
    enriched = _merge_join(
        enriched.withColumn("site", struct("point", "uen")), own_location_counts, "site"
    )
    nearest = get(
        F.filter("two_nearest", lambda neighbour: neighbour["uen"] != col("uen")), 0
    )
    return enriched.select(
        "location_id",
        "uen",
        (col("all_locations") - col("own_locations")).alias("nearby_locations"),
        (col("companies") - 1).alias("nearby_companies"),
        *[
            nearest[name].alias(f"nearest_{name}")
            for name in ("location_id", "uen", "distance_m")
        ],
    )


def find_nearby_companies(
    query_points: DataFrame,
    tables_dir: str,
    radius_m: float = 500,
    tile_points: int = MAX_POINTS_PER_TILE,
) -> DataFrame:
    """Return one row per query point and company address within the radius.

    Each row has the query point's columns, followed by ``location_id``, ``uen`` and ``distance_m``.

    Args:
        query_points: Rows with ``latitude`` and ``longitude``. Rows without valid coordinates are dropped.
        tables_dir: Directory containing the stored tables.
        radius_m: Search radius in metres.
        tile_points: Maximum number of points per join side in one tile.
    """
    locations = read_geocoded_locations(
        query_points.sparkSession, tables_dir
    ).withColumnRenamed("point", "other_point")
    targets = explode_candidate_cells(
        locations, to_cartesian(col("other_point")), radius_m
    )
    probes = query_points.filter(_is_geocoded()).select(
        struct("*").alias("place"), _point().alias("point")
    )
    return within_radius(probes, targets, radius_m, tile_points).select(
        "place.*", "location_id", "uen", "distance_m"
    )


def read_geocoded_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``location_id``, ``uen`` and ``point`` for each address with valid coordinates and a stored company."""
    ensure_checkpoint_dir(spark)
    paths = get_table_paths(spark, tables_dir)
    companies = spark.read.schema(schemas.COMPANIES).parquet(paths["companies"])
    locations = spark.read.schema(schemas.LOCATIONS).parquet(paths["company_locations"])
    points = locations.filter(_is_geocoded()).select(
        "location_id", "uen", _point().alias("point")
    )
    return _merge_join(points, companies.select("uen"), "uen", "left_semi").checkpoint()


def within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    tile_points: int = MAX_POINTS_PER_TILE,
) -> DataFrame:
    """Join each probe's ``point`` to the targets within the radius, adding ``distance_m`` and ``millimetres``.

    Each target must have an ``other_point`` and one row per ``cell`` that its search circle overlaps.
    """
    if radius_m < 0:
        raise ValueError(f"radius_m must not be negative, but is {radius_m}")
    probes = probes.withColumns(
        {"here": to_cartesian(col("point")), "probe_hash": xxhash64(*probes.columns)}
    )
    probes = probes.withColumn("cell", grid_cell(col("here"), radius_m))
    target_xyz = to_cartesian(col("other_point"))
    targets = targets.withColumns(
        {"there": target_xyz, "target_hash": xxhash64(*targets.columns)}
    )
    max_cell_size = max(probes.count(), targets.count())
    pairs = tiled_join(
        probes,
        targets,
        "cell",
        ("probe_hash", "target_hash"),
        max_cell_size,
        tile_points,
    )
    return _filter_within_radius(pairs, radius_m).drop(
        "cell", "here", "there", "probe_hash", "target_hash"
    )


def _filter_within_radius(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Filter pairs to those within the radius and add their distances."""
    return (
        pairs.filter(may_be_within_radius(col("here"), col("there"), radius_m))
        .withColumn(
            "distance_m", haversine_distance_m(col("point"), col("other_point"))
        )
        .withColumn("millimetres", floor(1000 * col("distance_m") + 0.5))
        .filter(col("millimetres") <= round(1000 * radius_m))
    )


def _found_answers(sites: DataFrame, radius_m: float, tile_points: int) -> DataFrame:
    """Return, per site ``point``, partial counts covering all addresses within the radius, including the nearest."""
    probes = sites.groupBy("point").agg(F.min("uen").alias("own_uen"))
    candidates = _build_cell_candidates(sites, radius_m)
    dense_cells = (
        candidates.groupBy("cell")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > tile_points)
    )
    if dense_cells.isEmpty():
        return within_radius(probes.select("point"), candidates, radius_m, tile_points)
    # Small enough to broadcast: there is at most one dense cell per `tile_points` candidates.
    dense_cells = broadcast(dense_cells.checkpoint())
    sparse_pairs = within_radius(
        probes.select("point"),
        candidates.join(dense_cells, "cell", "anti"),
        radius_m,
        tile_points,
    )
    dense_pairs = _search_blocks(
        probes,
        _build_spatial_blocks(candidates.join(dense_cells, "cell")),
        radius_m,
        tile_points,
    )
    return sparse_pairs.union(dense_pairs.select(*sparse_pairs.columns))


def _build_spatial_blocks(candidates: DataFrame) -> DataFrame:
    """Group each cell's candidates into Z-ordered blocks, each with a bounding ``box`` and an aggregated ``summary``.

    The summary is the candidate with the lowest ``location_id``, with the counts of the whole block. A shared company
    gets its own blocks, since it must be counted once however many of them match. Larger blocks mean fewer to scan but
    cost more to expand; the two costs balance at the cube root of the cell's candidate count (``crowd``).
    """
    point = col("other_point")
    shared_uen = when(col("is_shared"), col("uen"))
    indexed = candidates.withColumns(
        {
            "owner": shared_uen,
            "curve": z_order_index(point),
            "there": to_cartesian(point),
        }
    )
    candidate = struct(
        "other_point",
        "there",
        "uen",
        "location_id",
        "is_shared",
        "locations",
        "companies",
    )
    summary = min_by(candidate, "location_id")
    for count_column in ("locations", "companies"):
        summary = summary.withField(count_column, F.sum(count_column))
    return (
        with_position(indexed, ["cell", "owner", "curve", "location_id"])
        .groupBy(
            "cell", "owner", floor(col("position") / ceil(cbrt("crowd"))).alias("run")
        )
        .agg(
            F.min("position"),
            bounding_box(col("there")),
            summary,
            collect_list(candidate),
        )
        .drop("owner", "run")
        .toDF("cell", "block", "box", "summary", "answers")
        .checkpoint()
    )


def _search_blocks(
    probes: DataFrame, blocks: DataFrame, radius_m: float, tile_points: int
) -> DataFrame:
    """Match each probe against the blocks in its cell, using summaries where possible and expanding the rest.

    A first pass bounds the nearest-neighbour distance using the closest summary from another company. Addresses beyond
    that bound cannot be the nearest, so they are only counted: a hash aggregate sums the join output without a sort.
    """
    probe_xyz = col("here")
    box = col("box")
    summary = col("summary")
    probes = probes.withColumn("here", to_cartesian(col("point"))).withColumn(
        "cell", grid_cell(probe_xyz, radius_m)
    )
    max_cell_size = max(probes.count(), blocks.count())

    def join_intersecting_blocks(probe_df: DataFrame, block_df: DataFrame) -> DataFrame:
        # Use smaller tiles because a block costs more to process than a point.
        pairs = tiled_join(
            probe_df,
            block_df,
            "cell",
            ("point", "block"),
            max_cell_size,
            max(tile_points // 4, 8),
        )
        return pairs.filter(box_intersects_circle(box, probe_xyz, radius_m))

    other_company_distance = when(
        summary["uen"] != col("own_uen"), chord_distance_m(probe_xyz, summary["there"])
    )
    bounded_probes = (
        join_intersecting_blocks(probes, blocks.drop("answers"))
        .groupBy("cell", "point", "here")
        .agg(F.min(other_company_distance).alias("bound"))
        .checkpoint()
    )

    # If the bound is null, only the probe's own block can contain another company.
    is_close = col("is_close")
    bound = col("bound")
    candidates = when(
        box_within_circle(box, probe_xyz, radius_m) & ~is_close, array(summary)
    ).otherwise(col("answers"))
    pairs = (
        join_intersecting_blocks(bounded_probes, blocks)
        .withColumn(
            "is_close", box_within_distance(box, probe_xyz, coalesce(bound, lit(0.0)))
        )
        .select("point", "here", bound, is_close, inline(candidates))
    )
    may_be_nearest = is_close & (
        bound.isNull() | (chord_distance_m(probe_xyz, col("there")) <= bound + MARGIN_M)
    )
    group_keys = [
        when(may_be_nearest | col("is_shared"), col("uen")).alias("uen"),
        when(may_be_nearest, col("millimetres"))
        .otherwise(NEAREST_SENTINEL)
        .alias("millimetres"),
        *[
            when(may_be_nearest, col(name)).alias(name)
            for name in ("other_point", "location_id", "distance_m")
        ],
    ]
    counts = [F.sum(name).alias(name) for name in ("locations", "companies")]
    return (
        _filter_within_radius(pairs, radius_m)
        .groupBy("point", "is_shared", *group_keys)
        .agg(*counts)
    )


def _build_cell_candidates(sites: DataFrame, radius_m: float) -> DataFrame:
    """Build each cell's candidate rows, with pre-aggregated ``locations`` and ``companies`` counts.

    If a company has several sites in range of a cell, they are flagged ``is_shared`` and stay as separate rows. The
    remaining sites at each point are aggregated into at most two rows, each identified by its lowest ``location_id``:
    one for the first company and one for all the others.
    """
    site_xyz = to_cartesian(col("point"))
    cell_sites = explode_candidate_cells(sites, site_xyz, radius_m).withColumnRenamed(
        "point", "other_point"
    )
    probe_cells = sites.select(grid_cell(site_xyz, radius_m).alias("cell")).distinct()
    cell_sites = _merge_join(cell_sites, probe_cells, "cell", "left_semi").withColumn(
        "presence", struct("cell", "uen")
    )
    shared_flags = cell_sites.groupBy("presence").agg(
        (count("*") > 1).alias("is_shared")
    )
    cell_sites = (
        _merge_join(cell_sites, shared_flags, "presence").drop("presence").checkpoint()
    )

    unshared_sites = cell_sites.filter(~col("is_shared")).withColumn(
        "spot", struct("cell", "other_point")
    )
    min_location_ids = unshared_sites.groupBy("spot").agg(
        F.min("location_id").alias("first_id")
    )
    aggregated_sites = (
        _merge_join(unshared_sites, min_location_ids, "spot")
        .groupBy(
            "cell", "other_point", "is_shared", col("location_id") == col("first_id")
        )
        .agg(
            min_by("uen", "location_id").alias("uen"),
            F.min("location_id").alias("location_id"),
            F.sum("locations").alias("locations"),
            count("*").alias("companies"),
        )
    )
    shared_sites = cell_sites.filter(col("is_shared")).withColumn("companies", lit(1))
    return shared_sites.union(
        aggregated_sites.select(*shared_sites.columns)
    ).checkpoint()


def _merge_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint so that neither side is broadcast.

    Spark's size estimates are based on a few narrow columns of compressed files and ignore that each address explodes
    into several cells. Without the hint, it would send tables far above the broadcast threshold through the driver.
    """
    return skew_join(df, table.hint("merge"), key, how)


def _is_geocoded() -> Column:
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def _point() -> Column:
    return struct(
        *[col(name).cast("double").alias(name) for name in ("latitude", "longitude")]
    )
