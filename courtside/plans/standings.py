"""Jobs that build conference standings from the schedule."""

from pyspark.sql import DataFrame, SparkSession

from courtside.keys import CURRENT_SEASON, SEASON_KEY
from courtside.operators import conferences, live, odds, standings, teams, tiebreaks
from courtside.sinks.tables import Table
from courtside.sources.landing import Landing
from courtside.workspace import output_folder


def standings_all_conferences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the standings of every conference for analysts to query.

    Overwrites ``standings``, partitioned by sport and season. Independent teams are ranked as a
    separate group under a null conference id.
    """
    records = standings.team_records(
        Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    )
    table = Table(spark, output_folder(spark, output), "standings", SEASON_KEY)
    return table.replace(standings.with_standing(records))


def team_game_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Unpivot each completed game into two rows, one per team, as the basis for team-level splits.

    Overwrites ``team_games``, partitioned by sport and season. Duplicates and nulls are preserved.
    """
    game_log = standings.team_game_log(
        Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    )
    return Table(spark, output_folder(spark, output), "team_games", SEASON_KEY).replace(
        game_log
    )


def live_standings(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compute records that include final results not yet published in the schedule.

    Returns the season's wins and losses per team and conference. Games with no completed schedule
    row fall back to their final scoreboard result and are counted in ``scoreboard_games``.
    """
    landing = Landing(spark, source)
    return live.live_records(landing.schedules(), landing.documents_to_parse(), season)


def standings_cleaned(spark: SparkSession, source: str) -> DataFrame:
    """Compute records without the data quality issues that published records deliberately retain.

    Drops duplicate and undecided games and uses each team's most frequent conference id, so there
    is one row per team and season, and total wins equal total losses.
    """
    return conferences.compute_cleaned_records(Landing(spark, source).schedules())


def standings_by_week(spark: SparkSession, source: str) -> DataFrame:
    """Build weekly snapshots of the standings to chart how a season developed.

    Returns running totals and the standing for each conference, Monday and team. Teams with no
    games in a week still get a row, since their rank can change.
    """
    return conferences.compute_weekly_standings(Landing(spark, source).schedules())


def conference_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three teams in each conference for an overview page.

    Includes all teams tied for a top-three rank.
    """
    landing = Landing(spark, source)
    records = standings.team_records(landing.schedules(standings.NEEDED_COLUMNS))
    return conferences.get_conference_leaders(
        records, landing.teams(), landing.conferences()
    )


def standings_head_to_head_tiebreak(spark: SparkSession, source: str) -> DataFrame:
    """Break ties in conference win percentage using head-to-head results.

    Returns each team's rank before and after the tiebreak, and the number of teams still tied.
    """
    return tiebreaks.head_to_head_standings(Landing(spark, source).schedules())


def conference_tournament_seeding(spark: SparkSession, source: str) -> DataFrame:
    """Seed each conference's tournament bracket from its regular-season results.

    Returns one row per entrant with its seed, its regular-season record, and either a bye or its
    first-round opponent.
    """
    landing = Landing(spark, source)
    return tiebreaks.tournament_brackets(landing.schedules(), landing.conferences())


def bracket_advancement_odds(spark: SparkSession, source: str) -> DataFrame:
    """Compute each seeded team's probability of advancing past each conference tournament round.

    Probabilities are calculated exactly from regular-season records. The final round's value is
    the probability of winning the title.
    """
    return odds.advancement_odds(conference_tournament_seeding(spark, source))


def season_simulation(
    spark: SparkSession, source: str, trials: int = odds.TRIALS
) -> DataFrame:
    """Run a Monte Carlo simulation of the remaining games to estimate conference title odds.

    Returns each team's first-place and top-three probabilities and its mean standing.
    """
    return odds.simulate_seasons(Landing(spark, source).schedules(), trials)


def title_race(spark: SparkSession, source: str) -> DataFrame:
    """Determine which teams can still finish with the most conference wins.

    ``magic_number`` is the combined number of team wins and strongest-rival losses needed to
    clinch. ``race_state`` is ``clinched``, ``alive`` or ``eliminated``.
    """
    return conferences.title_race(Landing(spark, source).schedules())


def projected_standings(spark: SparkSession, source: str) -> DataFrame:
    """Project each team's final record, adjusted for remaining strength of schedule.

    Returns the current record, the games remaining, and the expected final wins and losses.
    """
    return teams.projected_records(Landing(spark, source).schedules())


def combined_program_standings(spark: SparkSession, source: str) -> DataFrame:
    """Rank schools by their combined women's and men's conference records.

    Returns one row per season, conference and school, with per-sport and combined records.
    """
    landing = Landing(spark, source)
    return conferences.compute_combined_program_standings(
        landing.schedules(), landing.teams()
    )


def conference_membership_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each team's conference membership history to track realignment.

    Returns one row per continuous membership period, with the team's previous conference.
    """
    return conferences.build_membership_history(Landing(spark, source).schedules())


def conference_matchups(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate game results by conference pair to compare conference strength.

    Each pair appears twice, once from each conference's perspective.
    """
    landing = Landing(spark, source)
    return conferences.compute_conference_matchups(
        landing.schedules(), landing.conferences()
    )
