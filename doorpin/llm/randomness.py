"""Statistical randomness tests that distinguish generated keys from words, identifiers and paths."""

import math
import string
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple

# Common key encodings and their character classes, ordered from smallest alphabet to largest.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits, "-_"),
}

# The most frequent letters in Western European languages.
_COMMON_LETTERS = set("etaoinsrl" + "ETAOINSRL")

# Per-character increase in the combined test statistic for human-written text. It is lowest for mixed-case identifiers.
_NONCENTRALITY_PER_CHARACTER = 1.0
_KEY_FALSE_NEGATIVE_RATE = 0.001
_TYPICAL_KEY_BITS = 128


class RandomnessResult(NamedTuple):
    """Randomness test results for one token.

    ``p_if_random`` is the probability that a generated key looks at least this non-random. ``p_if_written`` is the
    probability that human-written text of the same length looks at least this random. ``bits`` is the token's maximum
    possible entropy.
    """

    encoding: str
    bits: float
    p_if_random: float
    p_if_written: float


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that covers the token, if any. Plain numbers and single-case words return None."""
    token_chars = set(token)
    for name, char_classes in ENCODINGS.items():
        if token_chars.issubset("".join(char_classes)):
            return (
                name
                if sum(not token_chars.isdisjoint(chars) for chars in char_classes) > 1
                else None
            )
    return None


def evaluate_randomness(token: str) -> RandomnessResult | None:
    """Test a token against i.i.d. uniform draws from its encoding's alphabet. Return None if no encoding matches."""
    encoding = infer_encoding(token)
    if encoding is None:
        return None
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    groups = [
        group
        for chars in map(set, char_classes)
        for group in (chars & _COMMON_LETTERS, chars - _COMMON_LETTERS)
    ]
    groups = list(filter(None, groups))

    # Tokens are short relative to the alphabet size, so test uniformity per character group as well as per character.
    group_chi2 = chi_squared(token, groups)
    char_z_score = _normal_score(chi_squared(token, alphabet), len(alphabet) - 1)
    z_scores = [
        char_z_score,
        runs_score(token, char_classes),
        serial_correlation_score(token, alphabet),
    ]
    p_values = [
        _normal_cdf(-_normal_score(group_chi2, len(groups) - 1)),
        *(2 * _normal_cdf(-abs(z)) for z in z_scores),
    ]

    # For human-written text the combined statistic grows with length, so longer tokens give more statistical power.
    total_chi2 = group_chi2 + sum(z**2 for z in z_scores)
    dof = len(groups) - 1 + len(z_scores)
    p_if_written = _normal_cdf(
        _normal_score(total_chi2, dof, _NONCENTRALITY_PER_CHARACTER * len(token))
    )
    return RandomnessResult(
        encoding,
        len(token) * math.log2(len(alphabet)),
        _fisher_combination(p_values),
        p_if_written,
    )


def chi_squared(token: str, groups: Sequence[Collection[str]]) -> float:
    """Return Pearson's chi-squared statistic against a uniform character distribution, binned by ``groups``."""
    counts = Counter(token)
    expected_per_char = len(token) / sum(map(len, groups))
    cells = (
        (sum(counts[char] for char in group), len(group) * expected_per_char)
        for group in groups
    )
    return sum((observed - expected) ** 2 / expected for observed, expected in cells)


def runs_score(token: str, char_classes: Sequence[str]) -> float:
    """Return the runs test z-score over character classes. Positive means more runs than expected at random."""
    char_to_class = {
        char: class_index
        for class_index, chars in enumerate(char_classes)
        for char in chars
    }
    p_same_pair, p_same_triple = (
        sum((len(chars) / len(char_to_class)) ** k for chars in char_classes)
        for k in (2, 3)
    )
    n_pairs = len(token) - 1
    n_transitions = sum(
        char_to_class[left] != char_to_class[right] for left, right in pairwise(token)
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (n_transitions - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)


def serial_correlation_score(token: str, alphabet: str) -> float:
    """Return the z-score of the lag-1 serial correlation of character values, relative to random draws."""
    centered = [alphabet.index(char) - (len(alphabet) - 1) / 2 for char in token]
    variance = (len(alphabet) ** 2 - 1) / 12
    return (
        sum(left * right for left, right in pairwise(centered))
        / variance
        / math.sqrt(len(token) - 1)
    )


def _normal_score(statistic: float, dof: int, noncentrality: float = 0.0) -> float:
    """Convert a possibly noncentral chi-squared statistic to a z-score (Patnaik and Wilson-Hilferty approximations)."""
    variance = 2 * (dof + 2 * noncentrality) / (9 * (dof + noncentrality) ** 2)
    return (math.cbrt(statistic / (dof + noncentrality)) - 1 + variance) / math.sqrt(
        variance
    )


def _normal_cdf(z_score: float) -> float:
    return math.erfc(-z_score / math.sqrt(2)) / 2


def _fisher_combination(p_values: Sequence[float]) -> float:
    """Combine the p-values of independent tests using Fisher's method."""
    product = max(math.prod(p_values), math.ulp(0))
    return product * sum(
        (-math.log(product)) ** power / math.factorial(power)
        for power in range(len(p_values))
    )


def discover_keys(tokens: set[str], false_discovery_rate: float) -> set[str]:
    """Return tokens that look like generated keys, with a false discovery rate of about the given value or lower.

    Uses the weighted Benjamini-Hochberg procedure. Short tokens are far more likely to be words than keys, so a
    token's weight is halved for each byte it falls short of a typical key. Tokens that are clearly non-random count
    toward the number of hypotheses but are never returned.
    """
    ranked = sorted(
        (_weighted_p_value(result), token)
        for token in tokens
        if (result := evaluate_randomness(token))
    )
    passing_ranks = [
        rank
        for rank, (p, _) in enumerate(ranked, 1)
        if p <= false_discovery_rate * rank / len(ranked)
    ]
    return {token for _, token in ranked[: max(passing_ranks, default=0)]}


def _weighted_p_value(result: RandomnessResult) -> float:
    if result.p_if_random < _KEY_FALSE_NEGATIVE_RATE:
        return math.inf
    return result.p_if_written * 2 ** (max(_TYPICAL_KEY_BITS - result.bits, 0) / 8)
