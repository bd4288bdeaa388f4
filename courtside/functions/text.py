"""Parse numbers, ids and game phases from scoreboard strings. Malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINAL_PREFIX = "Final"
HALFTIME = "Halftime"
CALLED_OFF_STATUSES = ("Postponed", "Canceled")

_CLOCK_PATTERN = r"\A([0-9]{1,2}):([0-9]{2}) - "


def _parse_digits(text: Column, max_digits: int, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text).cast(data_type)


def parse_score(text: Column) -> Column:
    """Parse a score of 1 to 9 ASCII digits as an integer."""
    return _parse_digits(text, 9, "int")


def parse_long(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a 64-bit integer."""
    return _parse_digits(text, 18, "bigint")


def parse_canonical_id(text: Column) -> Column:
    """Parse an id in canonical decimal form. Values such as ``007`` and `` 7`` return null."""
    parsed_id = text.try_cast("bigint")
    return F.when(parsed_id.cast("string") == text, parsed_id)


def is_final(status: Column | str = "status") -> Column:
    """Check whether the game has ended, in regulation (``Final``) or overtime (``Final/OT``)."""
    return F.startswith(status, F.lit(FINAL_PREFIX))


def is_in_play(status: Column, period: Column) -> Column:
    """Check whether the game has started and is not yet final."""
    return (period >= 1) & ~is_final(status)


def game_phase(status_col: str = "status", period_col: str = "period") -> Column:
    return (
        F.when(is_final(status_col), "final")
        .when(F.col(status_col).isin(*CALLED_OFF_STATUSES), "called_off")
        .when(F.col(period_col) >= 1, "live")
        .when(F.col(period_col) == 0, "scheduled")
        .otherwise("unknown")
    )


def parse_clock_seconds(status_col: str = "status") -> Column:
    """Parse the seconds remaining in the period from a status such as ``8:39 - 2nd``."""
    minutes, seconds = (
        F.nullif(F.regexp_extract(status_col, _CLOCK_PATTERN, group), F.lit("")).cast(
            "int"
        )
        for group in (1, 2)
    )
    return minutes * 60 + seconds


def regulation_periods(sport_col: str = "sport") -> Column:
    """Return the number of regulation periods: four quarters for women, otherwise two halves."""
    return F.when(F.col(sport_col) == "wbb", 4).otherwise(2)
