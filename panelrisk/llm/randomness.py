"""Statistical tests of whether a string was sampled uniformly at random from its encoding's alphabet."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

DIGITS = string.digits
UPPER = string.ascii_uppercase
LOWER = string.ascii_lowercase

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": DIGITS + "abcdef",
    "hex_upper": DIGITS + "ABCDEF",
    "base32": "234567" + UPPER,
    "base36": DIGITS + LOWER,
    "base36_upper": DIGITS + UPPER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": "+/" + DIGITS + UPPER + LOWER,
    "base64url": "-_" + DIGITS + UPPER + LOWER,
}


def infer_encoding(value: str) -> str | None:
    """Return the name of the smallest matching alphabet, or None if the string is all digits or nothing matches.

    Letter-only strings are classified as base62 unless they are hexadecimal. Otherwise an ordinary word would be
    tested against a single-case alphabet, where no test can distinguish it from a random string.
    """
    characters = set(value)
    if characters <= set(DIGITS):
        return None
    has_digit = not characters.isdisjoint(DIGITS)
    for name, alphabet in ALPHABETS.items():
        if characters <= set(alphabet) and (
            has_digit or name not in ("base32", "base36", "base36_upper")
        ):
            return name
    return None


def p_value(value: str, alphabet: str) -> float:
    """Return the combined p-value for the null hypothesis that the string is uniformly random.

    The two frequency tests are correlated, as are the two order tests, so each pair contributes its smaller p-value
    with the Sidak correction. Frequency and order are independent and are combined using Fisher's method.
    """
    symbols = [alphabet.index(character) for character in value]
    alphabet_size = len(alphabet)
    frequency_p = min(
        uniformity(symbols, alphabet_size), class_uniformity(value, alphabet)
    )
    order_p = min(runs(symbols, alphabet_size), serial(symbols, alphabet_size))
    return chi_squared_tail(
        -2 * sum(math.log(max(p * (2 - p), 1e-300)) for p in (frequency_p, order_p)), 4
    )


def uniformity(symbols: Sequence[int], alphabet_size: int) -> float:
    """Return the chi-squared p-value for uniform symbol frequencies, continuity-corrected for the coarse statistic."""
    expected = len(symbols) / alphabet_size
    statistic = (
        sum(count * count for count in Counter(symbols).values()) - 1
    ) / expected - len(symbols)
    return chi_squared_tail(statistic, alphabet_size - 1)


def class_uniformity(value: str, alphabet: str) -> float:
    """Return the chi-squared p-value for the counts of uppercase, lowercase and other characters.

    Pooling characters into classes gives the test power even on short strings.
    """
    observed, class_sizes = (
        Counter((c.isupper(), c.islower()) for c in chars)
        for chars in (value, alphabet)
    )
    expected = {
        char_class: count * len(value) / len(alphabet)
        for char_class, count in class_sizes.items()
    }
    statistic = sum(
        (observed[char_class] - mean) ** 2 / mean
        for char_class, mean in expected.items()
    )
    return chi_squared_tail(statistic, len(expected) - 1)


def runs(symbols: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of a two-sided runs test.

    A random string switches between the lower and upper half of its alphabet at half of its adjacent pairs on average.
    """
    transitions = sum(
        a != b for a, b in pairwise(2 * symbol >= alphabet_size for symbol in symbols)
    )
    n_pairs = len(symbols) - 1
    return _two_sided(max(abs(2 * transitions - n_pairs) - 1, 0) / math.sqrt(n_pairs))


def serial(symbols: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of a two-sided test for lag-1 serial correlation."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    covariance = sum((a - mean) * (b - mean) for a, b in pairwise(symbols))
    return _two_sided(covariance / variance / math.sqrt(len(symbols) - 1))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, which is a finite sum for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half, is_odd = statistic / 2, dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(series + is_odd * math.erfc(math.sqrt(half)), 1.0)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
