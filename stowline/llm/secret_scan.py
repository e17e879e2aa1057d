"""Secret detection by regex patterns and randomness tests, using only DataFrame functions.

Every long token goes through the tests in ``randomness``. Words, paths and identifiers fail them,
while keys pass. Among millions of keys some fail by chance, so the Benjamini-Hochberg procedure
controls the false discovery rate across the corpus. It runs separately for each length band, as the
tests have less power on short tokens. Tokens not rejected as non-random are reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stowline.llm import randomness
from stowline.llm.expressions import find_matches, let
from stowline.llm.words import sanitize_text
from stowline.sources.scratch import materialize

RANDOM_KIND = "random"
# Known secret formats: an assignment to a sensitive name, an access key id, a long hex string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
_MIN_ASSIGNED_CHARS = 8
_MIN_TOKEN_CHARS = 20
_TOKEN_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{_MIN_TOKEN_CHARS},}}"
_P_VALUE_STEPS = 1000


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    ``kind`` is a key of ``PATTERNS``, whose spans may overlap, or ``random`` for a random token not
    covered by a pattern span. Spans are sorted by start, then by kind in that order. Offsets are in
    code points and ``end`` is exclusive. ``pattern_spans`` excludes the ``random`` spans.

    ``false_discovery_rate`` is the expected fraction of truly random tokens among those of 20 to 39
    characters classified as non-random. The rate is halved each time the length doubles.

    Null or empty text has no spans, and long text is not truncated. Null and duplicate ids pass
    through, duplicate rows get identical spans, and a repeated token counts as one hypothesis.
    Other columns are not read, and empty input returns no rows.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("The false discovery rate must lie between 0 and 1")
    text = sanitize_text()
    pattern_spans = concat(*(_find_pattern_spans(text, kind) for kind in PATTERNS))
    findings = docs.select(
        "doc_id", pattern_spans.alias("known"), _score_tokens(text).alias("tokens")
    )
    findings = materialize(findings, "secret-findings")
    cutoffs = lit(_benjamini_hochberg_cutoffs(findings, false_discovery_rate))
    random_spans = transform(
        F.filter("tokens", lambda token: token.p_value > cutoffs[token.band]),
        lambda token: _make_span(RANDOM_KIND, token),
    )
    spans_df = findings.select(
        "doc_id", _merge_spans(concat("known", random_spans)).alias("spans")
    )
    return spans_df.withColumn(
        "pattern_spans", F.filter("spans", lambda x: x.kind != RANDOM_KIND)
    )


def _make_span(kind: str, match: Column) -> Column:
    return struct(
        lit(kind).alias("kind"), match.start.alias("start"), match.end.alias("end")
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, PATTERNS[kind], 2))
            >= _MIN_ASSIGNED_CHARS
        )

    matches = find_matches(text, PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, meets_min_length)
    return transform(matches, lambda match: _make_span(kind, match))


def _score_tokens(text: Column) -> Column:
    """Return the tokens with a recognized encoding, each with its length band and p-value."""

    def score_token(match: Column) -> Column:
        def compute_p_value(encoding: Column) -> Column:
            p_values = randomness.run_randomness_tests(match.value, encoding)
            return when(encoding.isNotNull(), randomness.combine_p_values(p_values))

        length_band = length(F.bin(floor(length(match.value) / _MIN_TOKEN_CHARS))) - 1
        return struct(
            match.start.alias("start"),
            match.end.alias("end"),
            xxhash64(match.value).alias("identity"),
            length_band.alias("band"),
            let(randomness.infer_encoding(match.value), compute_p_value).alias(
                "p_value"
            ),
        )

    tokens = transform(find_matches(text, _TOKEN_PATTERN), score_token)
    return F.filter(tokens, lambda token: token.p_value.isNotNull())


def _benjamini_hochberg_cutoffs(
    findings: DataFrame, false_discovery_rate: float
) -> list[float]:
    """Return each band's p-value cutoff for classifying tokens as non-random, or -1 if none qualify.

    Benjamini-Hochberg picks the largest cutoff t such that a fraction of at least
    t / false_discovery_rate of the p-values is below t. Using a histogram avoids sorting them.
    """
    bin_width = false_discovery_rate / F.pow(2, "band") / _P_VALUE_STEPS
    bin_index = least(floor(col("p_value") / bin_width) + 1, lit(_P_VALUE_STEPS + 1))
    hypotheses = findings.select(inline("tokens")).select("identity", "band", "p_value")
    histogram = hypotheses.distinct().groupBy("band", bin_index.alias("step")).count()
    band_window = Window.partitionBy("band")
    cdf = F.sum("count").over(band_window.orderBy("step")) / F.sum("count").over(
        band_window
    )
    cumulative_df = histogram.withColumn("reach", floor(cdf * _P_VALUE_STEPS))
    cutoffs_df = (
        cumulative_df.where("step <= reach")
        .groupBy("band")
        .agg(F.max(col("step") * bin_width))
    )
    # A text is shorter than 2 ** 31 characters, which bounds the number of bands.
    cutoffs = dict(cutoffs_df.collect())
    return [cutoffs.get(band, -1.0) for band in range(31)]


def _merge_spans(spans: Column) -> Column:
    """Sort spans and drop ``random`` spans that are contained in an earlier span."""
    kinds = lit([*PATTERNS, RANDOM_KIND])

    def add_sort_key(span: Column) -> Column:
        return struct(span.start, array_position(kinds, span.kind), span.alias("span"))

    def drop_covered(sorted_spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous_ends = (
                get(sorted_spans, index - lag).end
                for lag in range(1, len(PATTERNS) + 1)
            )
            return (span.kind != RANDOM_KIND) | (
                greatest(lit(0), *previous_ends) < span.end
            )

        return F.filter(sorted_spans, should_keep)

    return let(sort_array(transform(spans, add_sort_key))["span"], drop_covered)
