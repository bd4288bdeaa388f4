"""Connected components of the matchup graph and shortest paths in the win graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.keys import DEFAULT_CONFERENCE_ID, SEASON_KEY, TEAM_KEY
from courtside.operators import games
from courtside.operators.relational import broadcast_if_small, most_common
from courtside.workspace import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_count,
)


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hash node of itself and its neighbors, salted by iteration."""
    candidates = edges.select(
        *TEAM_KEY, F.explode(F.array("team_id", "opponent_id")).alias("host")
    )
    representative = F.min_by("host", F.xxhash64(F.lit(iteration), "host"))
    return candidates.groupBy(*TEAM_KEY).agg(representative.alias("host"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, dropping self-loops and duplicates."""
    return (
        edges.join(mapping, list(TEAM_KEY))
        .join(
            mapping.toDF(*SEASON_KEY, "opponent_id", "other_host"),
            [*SEASON_KEY, "opponent_id"],
        )
        .filter(F.col("host") != F.col("other_host"))
        .selectExpr(*SEASON_KEY, "host AS team_id", "other_host AS opponent_id")
        .distinct()
    )


def _resolve_representatives(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Replace each ``host`` with its representative in ``next_mapping``, if it has one."""
    joined = mapping.join(
        next_mapping.toDF(*SEASON_KEY, "host", "next_host"),
        [*SEASON_KEY, "host"],
        "left",
    )
    return joined.withColumn("host", F.coalesce("next_host", "host")).select(
        *mapping.columns
    )


def schedule_components(schedules: DataFrame) -> DataFrame:
    """Find connected components over completed games, labeling each with its lowest team id.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). The graph shrinks by a constant
    factor per iteration regardless of topology, so even a long path takes O(log n) iterations.
    """
    neighbor_id = F.when(F.col("opponent_id") != F.col("team_id"), F.col("opponent_id"))
    team_games = games.known_team_games(games.filter_completed_games(schedules))
    matchups, edge_count = materialize_with_count(
        team_games.select(*TEAM_KEY, neighbor_id.alias("opponent_id")).distinct()
    )

    teams = matchups.groupBy(*TEAM_KEY).agg(F.count("opponent_id").alias("opponents"))
    mappings = [teams.withColumn("host", F.col("team_id"))]
    edges = matchups.filter(F.col("opponent_id").isNotNull())
    while edge_count:
        mappings.append(materialize(_choose_representatives(edges, len(mappings))))
        edges, edge_count = materialize_with_count(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    while mappings:
        labels = _resolve_representatives(mappings.pop(), labels)
    labels = materialize(labels)
    components = labels.groupBy(*SEASON_KEY, "host").agg(
        F.min("team_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return labels.join(components, [*SEASON_KEY, "host"]).select(
        *TEAM_KEY, "component_id", "component_size", "opponents"
    )


def _extend_chains(
    teams: DataFrame, frontier: DataFrame, win_edges: DataFrame, depth: int
) -> DataFrame:
    """Run one BFS step, assigning ``depth`` to unvisited teams beaten by a frontier team."""
    candidates = win_edges.join(frontier, list(TEAM_KEY)).selectExpr(
        *SEASON_KEY, "opponent_id AS team_id", "team_id AS offered_by"
    )
    is_newly_visited = F.min("chain_length").isNull() & F.min("offered_by").isNotNull()
    predecessor = F.when(is_newly_visited, F.min("offered_by")).otherwise(
        F.min("beaten_by")
    )
    return (
        teams.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*TEAM_KEY)
        .agg(
            F.when(is_newly_visited, depth)
            .otherwise(F.min("chain_length"))
            .alias("chain_length"),
            predecessor.alias("beaten_by"),
        )
    )


def win_chains(
    schedules: DataFrame, conference_id: int = DEFAULT_CONFERENCE_ID
) -> DataFrame:
    """Find the shortest win path from the conference's leader in wins to every other team.

    Runs a breadth-first search over all seasons at once, until the frontier is empty.
    """
    team_games = games.team_games(games.filter_decided_games(schedules))
    member_wins = team_games.filter(
        F.col("won") & (F.col("conference_id") == conference_id)
    )
    leaders = materialize(
        most_common(member_wins, SEASON_KEY, "team_id").toDF(*SEASON_KEY, "leader_id")
    )
    win_edges = materialize(
        team_games.filter("won").select(*TEAM_KEY, "opponent_id").distinct()
    )

    teams = (
        win_edges.select(
            *SEASON_KEY, F.explode(F.array("team_id", "opponent_id")).alias("team_id")
        )
        .distinct()
        .join(leaders, list(SEASON_KEY))
        .select(
            *TEAM_KEY,
            F.when(F.col("team_id") == F.col("leader_id"), 0).alias("chain_length"),
            F.lit(None).cast("bigint").alias("beaten_by"),
        )
    )
    for depth in count():
        on_frontier = F.col("chain_length") == depth
        teams, metrics = checkpoint_with_metrics(
            teams, frontier=F.count_if(on_frontier)
        )
        if not metrics["frontier"]:
            break
        frontier = broadcast_if_small(
            teams.filter(on_frontier).select(*TEAM_KEY), metrics["frontier"]
        )
        teams = _extend_chains(teams, frontier, win_edges, depth + 1)
    return teams.join(leaders, list(SEASON_KEY)).select(
        *TEAM_KEY, "leader_id", "chain_length", "beaten_by"
    )
