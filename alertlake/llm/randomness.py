"""Statistical tests for whether short strings look randomly sampled from their encoding's alphabet."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from alertlake.llm import arrays

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Encodings used for secret keys, smallest alphabet first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "url_base64": _BASE62 + "-_",
    "mixed_base64": _BASE62 + "+/-_",
}

_VOWELS = "aeiouAEIOU"


def infer_encodings(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, for each string, the index in ALPHABETS of the smallest alphabet containing all its characters.

    A small alphabet is only inferred if the string has both a digit and a letter; otherwise base62 or larger is assumed.
    """

    def count_chars(charset: str) -> np.ndarray:
        return arrays.sum_by_group(
            arrays.build_byte_mask(charset.encode())[symbols], bounds
        )

    has_digit_and_letter = (count_chars(digits) > 0) & (
        count_chars(ascii_lowercase + ascii_uppercase) > 0
    )
    matches = [
        (count_chars(alphabet) == np.diff(bounds))
        & (has_digit_and_letter | (len(alphabet) >= len(_BASE62)))
        for alphabet in ALPHABETS.values()
    ]
    return np.argmax(matches, axis=0)


def _chi_squared(
    categories: np.ndarray, bounds: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    string_count = len(bounds) - 1
    observed = np.bincount(
        arrays.bounds_to_group_ids(bounds) * len(probabilities) + categories,
        minlength=string_count * len(probabilities),
    )
    expected = np.outer(np.diff(bounds), probabilities)
    return ((observed.reshape(expected.shape) - expected) ** 2 / expected).sum(axis=1)


def _chi_squared_to_z_score(chi_squared: np.ndarray, dof: float) -> np.ndarray:
    """Return the z-score with the same tail probability, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (np.cbrt(chi_squared / dof) - 1 + variance) / np.sqrt(variance)


def _neighbour_correlation(standardised: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each string's lag-1 autocorrelation statistic, which is standard normal for independent values."""
    products = standardised * np.roll(standardised, 1)
    products[bounds[:-1]] = 0
    return arrays.sum_by_group(products, bounds) / np.sqrt(np.diff(bounds) - 1)


def structure_scores(
    symbols: np.ndarray, bounds: np.ndarray, alphabet: str
) -> np.ndarray:
    """Score each string's non-randomness: approximately standard normal for random strings, and higher otherwise.

    Combines chi-squared tests of uniformity over characters and character classes (digits, and
    vowels and consonants of each case), a runs test on the lower and upper halves of the alphabet,
    and a serial correlation test.
    """
    size = len(alphabet)
    byte_to_value = np.zeros(256, np.int64)
    byte_to_value[list(alphabet.encode())] = np.arange(size)
    values = byte_to_value[symbols]
    char_classes = [
        char.isupper() + 2 * char.islower() + 4 * (char in _VOWELS) for char in alphabet
    ]
    _, value_to_class, class_sizes = np.unique(
        char_classes, return_inverse=True, return_counts=True
    )

    class_chi_squared = _chi_squared(value_to_class[values], bounds, class_sizes / size)
    char_z = _chi_squared_to_z_score(
        _chi_squared(values, bounds, np.full(size, 1 / size)), size - 1
    )
    # A new run starts wherever adjacent characters fall in different halves of the alphabet.
    runs_z = _neighbour_correlation(np.where(values < size / 2, -1.0, 1.0), bounds)
    serial_z = _neighbour_correlation(
        (values - (size - 1) / 2) / np.sqrt((size**2 - 1) / 12), bounds
    )
    # The runs and serial statistics have a correlation of 3/4, so decorrelate them before combining.
    serial_z = (serial_z - 0.75 * runs_z) / np.sqrt(1 - 0.75**2)
    combined = class_chi_squared + np.maximum(char_z, 0) ** 2 + runs_z**2 + serial_z**2
    return _chi_squared_to_z_score(combined, len(class_sizes) - 1 + 2.5)
