"""Randomness tests for short strings, relative to each string's inferred encoding.

Three statistics are computed: the chi-squared distance from a uniform distribution over the
alphabet, the number of runs, and the serial correlation. Two null hypotheses are tested: that the
string is random, and that it is ordinary text. Both are needed because a short word provides too
little evidence to reject the first.
"""

import string
from collections import Counter
from itertools import pairwise
from math import erfc, hypot, sqrt
from typing import NamedTuple

# The alphabets of common encodings, smallest first. A string is assigned the first that matches.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "letters": string.ascii_uppercase + string.ascii_lowercase,
    "base62": string.ascii_uppercase + string.ascii_lowercase + string.digits,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_",
    "A" * 26 + "a" * 26 + "0" * 10 + "_" * 4,
)
# Character class transitions typical of words, names and paths. Any other pair starts a new run.
_RUN_CONTINUATION_PAIRS = {"aa", "AA", "00", "Aa", "_a", "_A", "_0", "__"}

# A conservative model of ordinary identifiers: a new run every five characters, and an index of
# coincidence at least 1.5 times that of a uniform distribution.
_TEXT_RUN_RATE = 0.2
_TEXT_COINCIDENCE_INDEX = 0.045
_TEXT_UNEVENNESS = 1.5


class RandomnessAssessment(NamedTuple):
    """Test p-values: ``p_random`` is small for structured strings, and ``p_text`` for non-text."""

    encoding: str
    p_random: float
    p_text: float


def _upper_tail(z: float) -> float:
    return erfc(z / sqrt(2)) / 2


def _count_equal_pairs(token: str) -> int:
    return sum(count * (count - 1) // 2 for count in Counter(token).values())


def uniformity_score(token: str, alphabet: str) -> float:
    """Return Pearson's chi-squared statistic as a z-score, using the Wilson-Hilferty transform."""
    n, alphabet_size = len(token), len(alphabet)
    chi_squared = alphabet_size * (2 * _count_equal_pairs(token) + n) / n - n
    variance = 2 / (9 * (alphabet_size - 1))
    return ((chi_squared / (alphabet_size - 1)) ** (1 / 3) - 1 + variance) / sqrt(
        variance
    )


def runs_score(values: list[float]) -> float:
    """Return the z-score of the number of runs above and below zero."""
    num_pairs = len(values) - 1
    sign_changes = sum((left < 0) != (right < 0) for left, right in pairwise(values))
    return (sign_changes - num_pairs / 2) / sqrt(num_pairs / 4)


def correlation_score(values: list[float], alphabet_size: int) -> float:
    """Return the z-score of the lag-1 autocorrelation of centered symbol indices."""
    variance = (alphabet_size**2 - 1) / 12
    return (
        sum(left * right for left, right in pairwise(values))
        / variance
        / sqrt(len(values) - 1)
    )


def _p_random(token: str, alphabet: str) -> float:
    """Combine the p-values of the three two-sided tests using the Simes method."""
    values = [alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in token]
    z_scores = (
        uniformity_score(token, alphabet),
        runs_score(values),
        correlation_score(values, len(alphabet)),
    )
    p_values = sorted(2 * _upper_tail(abs(z)) for z in z_scores)
    return min(
        p_value * len(p_values) / rank for rank, p_value in enumerate(p_values, 1)
    )


def _p_text(token: str, alphabet: str) -> float:
    """Return the p-value of the token's uniformity and character class runs under the text model.

    The two z-scores are weighted by their expected values for a random string of this length and
    alphabet, so a test that cannot distinguish random strings from text gets zero weight.
    """
    n, alphabet_size = len(token), len(alphabet)
    num_pairs = n * (n - 1) / 2
    coincidence = max(_TEXT_COINCIDENCE_INDEX, _TEXT_UNEVENNESS / alphabet_size)
    pairs_std = sqrt(num_pairs * coincidence * (1 + (n - 2) * coincidence / 2))
    uniformity_z = (num_pairs * coincidence - _count_equal_pairs(token)) / pairs_std
    uniformity_weight = num_pairs * (coincidence - 1 / alphabet_size) / pairs_std

    class_counts = Counter(alphabet.translate(_CHAR_CLASS_TABLE))
    random_run_rate = (
        1
        - sum(
            class_counts[left] * class_counts[right]
            for left, right in _RUN_CONTINUATION_PAIRS
        )
        / alphabet_size**2
    )
    num_run_starts = sum(
        left + right not in _RUN_CONTINUATION_PAIRS
        for left, right in pairwise(token.translate(_CHAR_CLASS_TABLE))
    )
    runs_std = sqrt((n - 1) * _TEXT_RUN_RATE * (1 - _TEXT_RUN_RATE))
    runs_z = (num_run_starts - (n - 1) * _TEXT_RUN_RATE) / runs_std
    runs_weight = (n - 1) * max(random_run_rate - _TEXT_RUN_RATE, 0) / runs_std

    weighted_sum = uniformity_z * uniformity_weight + runs_z * runs_weight
    return _upper_tail(weighted_sum / hypot(uniformity_weight, runs_weight))


def assess_randomness(token: str) -> RandomnessAssessment | None:
    """Test a string of two or more characters. Return None if it matches none of ``ENCODINGS``."""
    symbols = set(token)
    for encoding, alphabet in ENCODINGS.items():
        if symbols.issubset(alphabet):
            return RandomnessAssessment(
                encoding, _p_random(token, alphabet), _p_text(token, alphabet)
            )
    return None
