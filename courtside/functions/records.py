"""Column expressions for computing and formatting win-loss records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(flag_col: str) -> Column:
    """Check whether a nullable boolean column is true, treating null as false."""
    return F.col(flag_col).eqNullSafe(True)


def difference(total_col: str, subset_col: str) -> Column:
    """Subtract a count from a total. Losses are games minus wins, so no winner counts as a loss."""
    return F.col(total_col) - F.col(subset_col)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0. Otherwise nulls propagate."""
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def round_ratio(ratio: Column, digits: int = 3) -> Column:
    """Round half to even, so that 1/16 becomes 0.062."""
    return F.bround(ratio, digits)


def win_pct(wins_col: str, losses_col: str) -> Column:
    """Return the rounded winning percentage used to display and sort standings."""
    return round_ratio(safe_ratio(F.col(wins_col), F.col(wins_col) + F.col(losses_col)))


def format_record(wins: Column | str, losses: Column | str) -> Column:
    """Format a win-loss record, such as ``12-4``. Returns null if either count is null."""
    wins, losses = (
        F.col(count) if isinstance(count, str) else count for count in (wins, losses)
    )
    return F.concat(wins.cast("string"), F.lit("-"), losses.cast("string"))


def win_odds(wins_col: str = "wins", losses_col: str = "losses") -> Column:
    """Return team strength as Laplace-smoothed win odds, which equal 1 before the first game."""
    return (F.col(wins_col) + 1) / (F.col(losses_col) + 1)
