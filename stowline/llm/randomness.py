"""Statistical randomness tests for tokens, implemented as column expressions.

A token's encoding is the smallest alphabet that contains all its characters. Each test returns a
p-value under the null hypothesis that the characters were drawn at random from that alphabet.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    length,
    lit,
    log,
    map_from_arrays,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from stowline.llm.expressions import array_sum, let

# Alphabets used to encode keys, smallest first. Characters are ordered by their digit value.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHARACTER_CLASSES = (digits + "+/-_", ascii_uppercase, ascii_lowercase)
# Abramowitz and Stegun's formula 26.2.17 for the tail of the normal distribution.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_MIN_P_VALUE = 1e-300


def infer_encoding(token: Column) -> Column:
    """Return the name of the token's alphabet, or null if none fits or it is a plain word or number."""
    is_word_or_number = token.rlike("^([0-9]*|[a-z]*|[A-Z]*)$")
    candidates = (
        when(translate(token, x, "") == "", name) for name, x in ALPHABETS.items()
    )
    return when(~is_word_or_number, coalesce(*candidates))


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values with fields ``symbols``, ``classes``, ``runs`` and ``serial``."""

    def run_all(alphabet: Column) -> Column:
        size = length(alphabet).cast("double")
        centred = transform(
            split(token, ""), lambda x: instr(alphabet, x) - (size + 1) / 2
        )
        return let(
            centred,
            lambda values: struct(
                _uniformity_test(token, alphabet, split(alphabet, "")).alias("symbols"),
                _uniformity_test(token, alphabet, lit(list(_CHARACTER_CLASSES))).alias(
                    "classes"
                ),
                _runs_test(values).alias("runs"),
                _serial_correlation_test(values, (size * size - 1) / 12).alias(
                    "serial"
                ),
            ),
        )

    alphabets = map_from_arrays(lit(list(ALPHABETS)), lit(list(ALPHABETS.values())))
    return let(alphabets[encoding], run_all)


def combine_p_values(p_values: Column) -> Column:
    """Combine the p-values of the four randomness tests using Fisher's method."""

    def negative_log_sum(results: Column) -> Column:
        names = ("symbols", "classes", "runs", "serial")
        return -sum(log(greatest(results[name], lit(_MIN_P_VALUE))) for name in names)

    return let(
        let(p_values, negative_log_sum),
        lambda x: exp(-x) * (1 + x + x**2 / 2 + x**3 / 6),
    )


def _uniformity_test(token: Column, alphabet: Column, bins: Column) -> Column:
    """Run Pearson's chi-squared test on the token's character counts over bins of the alphabet."""

    def count_chars(text: Column, chars: Column) -> Column:
        return length(text) - length(call_function("translate", text, chars, lit("")))

    def chi_squared_term(chars: Column) -> Column:
        expected = length(token) / length(alphabet) * count_chars(alphabet, chars)
        return let(
            expected, lambda mean: (count_chars(token, chars) - mean) ** 2 / mean
        )

    def compute_p_value(valid_bins: Column) -> Column:
        # Wilson-Hilferty: the cube root of a chi-squared variable is approximately normal.
        dof = F.size(valid_bins) - 1
        variance = 2 / (9 * dof)
        cube_root = cbrt(array_sum(transform(valid_bins, chi_squared_term)) / dof)
        return _normal_tail((cube_root - 1 + variance) / sqrt(variance))

    return let(
        F.filter(bins, lambda chars: count_chars(alphabet, chars) > 0), compute_p_value
    )


def _runs_test(values: Column) -> Column:
    """Test whether half of the adjacent value pairs cross the alphabet's midpoint."""
    num_pairs = F.size(values) - 1
    crossings = F.size(
        F.filter(_adjacent_products(values), lambda product: product < 0)
    )
    return 2 * _normal_tail(F.abs(2 * crossings - num_pairs) / sqrt(num_pairs))


def _serial_correlation_test(values: Column, variance: Column) -> Column:
    """Test the values for lag-1 autocorrelation."""
    covariance = array_sum(_adjacent_products(values))
    return 2 * _normal_tail(F.abs(covariance) / variance / sqrt(F.size(values) - 1))


def _adjacent_products(values: Column) -> Column:
    num_pairs = F.size(values) - 1
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )


def _normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def survival_function(x: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(x))
        series = reduce(
            lambda acc, coef: (acc + coef) * t, reversed(_TAIL_COEFFICIENTS), lit(0.0)
        )
        tail_probability = exp(-x * x / 2) / math.sqrt(2 * math.pi) * series
        return let(tail_probability, lambda p: when(x >= 0, p).otherwise(1 - p))

    return let(z, survival_function)
