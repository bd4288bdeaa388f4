"""Find similar teams from earlier seasons with an exact, grid-based nearest-neighbor search.

Candidates are bucketed into cubic cells, and each team probes the block of 16 cells around it. Any
candidate closer than the nearest block boundary lies inside the block, so the result is exact once
enough matches fall within that radius. Teams with too few matches retry with twice the cell width.
The initial width is sized for the densest region, so only teams in sparse regions search widely.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.keys import CURRENT_SEASON
from courtside.operators.relational import broadcast_if_small, union_all
from courtside.operators.scoring import PROFILE_COLUMNS
from courtside.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

NEIGHBORS = 5

_MAX_INITIAL_CELL_WIDTH = 16.0
_MAX_INITIAL_CELL_ROWS = 200
_CELLS_PER_BLOCK = 2 ** len(PROFILE_COLUMNS)
_CELL_KEY = [f"cell_{name}" for name in PROFILE_COLUMNS]


def _with_cell(candidates: DataFrame, width: float) -> DataFrame:
    return candidates.withColumns(
        {f"cell_{n}": F.floor(F.col(n) / width) for n in PROFILE_COLUMNS}
    )


def _choose_initial_width(candidates: DataFrame) -> float:
    """Reduce the cell width until no cell exceeds ``_MAX_INITIAL_CELL_ROWS`` candidates."""
    width = _MAX_INITIAL_CELL_WIDTH
    while True:
        cell_counts = _with_cell(candidates, width).groupBy("sport", *_CELL_KEY).count()
        load_factor = (
            cell_counts.agg(F.max("count")).first()[0] or 0
        ) / _MAX_INITIAL_CELL_ROWS
        if load_factor <= 1:
            return width
        width /= (2 * load_factor) ** (1 / len(PROFILE_COLUMNS))


def _build_probes(points: DataFrame, width: float) -> DataFrame:
    """Explode each point into one row per cell of its block.

    ``reach`` is the search radius: the distance to the nearest block boundary.
    """
    block_center = {
        name: F.floor(F.col(name) / width + 0.5) for name in PROFILE_COLUMNS
    }
    offsets = (
        F.abs(F.col(name) - block_center[name] * width) for name in PROFILE_COLUMNS
    )
    cell_cols = {
        f"cell_{n}": block_center[n] - F.getbit("corner", F.lit(i))
        for i, n in enumerate(PROFILE_COLUMNS)
    }
    return (
        points.withColumn("reach", width - F.greatest(*offsets))
        .withColumn(
            "corner", F.explode(F.sequence(F.lit(0), F.lit(_CELLS_PER_BLOCK - 1)))
        )
        .withColumns(cell_cols)
        .withColumnsRenamed({name: f"own_{name}" for name in PROFILE_COLUMNS})
    )


def _euclidean_distance() -> Column:
    diffs = [F.col(name) - F.col(f"own_{name}") for name in PROFILE_COLUMNS]
    return F.sqrt(sum(diff * diff for diff in diffs))


def _find_nearest_neighbors(
    points: DataFrame,
    point_count: int,
    candidates: DataFrame,
    width: float,
    num_neighbors: int,
) -> DataFrame:
    """Add ``matches``: each point's nearest candidates within its search radius, nearest first."""
    probes = broadcast_if_small(
        _build_probes(points, width), point_count * _CELLS_PER_BLOCK
    )
    match_cols = ("distance", "season", "team_id")
    distance_window = Window.partitionBy("point").orderBy(*match_cols)
    matches = (
        _with_cell(candidates, width)
        .join(probes, ["sport", *_CELL_KEY])
        .withColumn("distance", _euclidean_distance())
        .filter(F.col("distance") <= F.col("reach"))
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= num_neighbors)
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(F.struct(*match_cols))).alias("matches"))
    )
    return points.join(matches, "point", "left")


def find_similar_teams(
    profiles: DataFrame, season: int = CURRENT_SEASON, num_neighbors: int = NEIGHBORS
) -> DataFrame:
    """Return each ``season`` profile's nearest neighbors from earlier seasons of the same sport."""
    profiles = materialize(profiles)
    profile_key = ("sport", *PROFILE_COLUMNS)
    teams = profiles.filter(F.col("season") == season)

    # Identical profiles are interchangeable, so search once per distinct profile and keep at most
    # num_neighbors duplicates of each candidate.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*profile_key).orderBy("season", "team_id")
    )
    historical = profiles.filter(F.col("season") < season).withColumn(
        "copy_no", duplicate_rank
    )
    candidates = materialize(historical.filter(F.col("copy_no") <= num_neighbors))
    capped_count = F.least(F.count("*"), F.lit(num_neighbors))
    target_counts = candidates.groupBy("sport").agg(capped_count.alias("wanted"))
    queries = teams.select(*profile_key).distinct().join(target_counts, "sport")
    queries_with_id = queries.withColumn("point", F.monotonically_increasing_id())
    points, pending_count = materialize_with_count(queries_with_id)

    is_done = F.array_size("matches").eqNullSafe(F.col("wanted"))
    width = _choose_initial_width(candidates.filter(F.col("copy_no") == 1))
    results = []
    while pending_count or not results:
        searched, metrics = materialize_with_metrics(
            _find_nearest_neighbors(
                points, pending_count, candidates, width, num_neighbors
            ),
            pending=F.count_if(~is_done),
        )
        results.append(searched.filter(is_done))
        points = searched.filter(~is_done).drop("matches")
        pending_count = metrics["pending"]
        width *= 2

    return (
        teams.join(union_all(results), list(profile_key))
        .select("sport", "team_id", F.posexplode("matches").alias("position", "match"))
        .select(
            "sport",
            "team_id",
            (F.col("position") + 1).alias("neighbor_no"),
            F.col("match.season").alias("similar_season"),
            F.col("match.team_id").alias("similar_team_id"),
            "match.distance",
        )
    )
