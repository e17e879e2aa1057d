"""All keys and passwords in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from stowline.llm import randomness
from stowline.llm.queries import secret_spans
from stowline.llm.randomness import ALPHABETS
from stowline.llm.secret_scan import scan_secrets
from tests.llm.corpus import make_documents, random_text
from tests.support import assert_rows_equal, explain_plan, read_table

# Secret kind -> (regex, capture group to check, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
NON_SECRET_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndClass",
    "src/main/resources/application",
    "maximum_number_of_retries_2024",
    "Donaudampfschifffahrtsgesellschaft",
    "internationalizations",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "a1B2a1B2a1B2a1B2a1B2a1B2a1B2",
    "31415926535897932384626433",
    "-" * 40,
]


def reference_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(encoding: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def detect_secrets(spark, tokens: list[str], **options) -> set[str]:
    texts = [f"😀 use {token}, please" for token in tokens]
    results = scan_secrets(make_documents(spark, enumerate(texts)), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in results
        for span in row.spans
    }


def test_pattern_spans_match_reference_regexes(spark):
    parts = [
        "Token",
        "api_KEY",
        "secret",
        "ſecret",
        " = ",
        ":",
        '"',
        " ",
        "😀é",
        "AKIA",
        "AB12CD",
    ]
    parts += ["0123456789abcdef", "\n", "x.y"]
    rows = [(n, "".join(random.Random(n).choices(parts, k=60))) for n in range(500)]
    rows += [(None, None), (500, ""), *[(501, "passwd=12345678 passwd=1234567")] * 2]
    rows += [(502, f"{random_text(50_000, 0)} " + "token: abcdefgh, " * 20_000)]
    results = scan_secrets(make_documents(spark, rows)).collect()
    spans = [(row.doc_id, list(map(tuple, row.pattern_spans))) for row in results]
    assert_rows_equal(
        spans, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )


def test_randomness_p_values_match_reference_formulas(spark):
    token, normal = key("base36", 60, 1), NormalDist()
    values = [ALPHABETS["base36"].index(character) - 17.5 for character in token]
    products = [a * b for a, b in pairwise(values)]
    chi_squared = sum(count**2 for count in Counter(token).values()) * 36 / 60 - 60
    encoding = randomness.infer_encoding(lit(token))
    p_values_col = randomness.run_randomness_tests(lit(token), encoding)
    encoding_name, p_values = spark.range(1).select(encoding, p_values_col).first()
    assert encoding_name == "base36"
    assert (p_values.symbols, p_values.runs, p_values.serial) == pytest.approx(
        (
            normal.cdf(
                (1 - 2 / 315 - math.cbrt(chi_squared / 35)) / math.sqrt(2 / 315)
            ),
            2 * normal.cdf(-abs(2 * sum(x < 0 for x in products) - 59) / math.sqrt(59)),
            2 * normal.cdf(-abs(sum(products)) * 12 / (36**2 - 1) / math.sqrt(59)),
        ),
        abs=1e-6,
    )


def test_detects_random_keys_in_every_encoding_and_ignores_identifiers(spark):
    key_specs = [(name, size) for name in ALPHABETS for size in (24, 30, 200)] * 20
    keys = [key(name, size, seed) for seed, (name, size) in enumerate(key_specs)]
    detected = detect_secrets(spark, keys + NON_SECRET_TOKENS)
    assert detected <= set(keys) and len(detected) >= 0.99 * len(keys)


def test_benjamini_hochberg_filters_tokens_per_length_bucket(spark):
    tokens = [
        key("base62", size, n) + "e" * (n % 12) for size in (26, 60) for n in range(125)
    ]
    text = col("text")
    p_value = randomness.combine_p_values(
        randomness.run_randomness_tests(text, randomness.infer_encoding(text))
    )
    scored = sorted(
        make_documents(spark, enumerate(tokens)).select(p_value, text).collect()
    )
    expected = set()
    for is_long, fdr in (False, 0.2), (True, 0.1):
        bucket = [(p, token) for p, token in scored if (len(token) >= 40) == is_long]
        cutoff = max(
            rank
            for rank, (p, _) in enumerate(bucket, 1)
            if p <= fdr * rank / len(bucket)
        )
        expected |= {token for _, token in bucket[cutoff:]}
    assert (
        detect_secrets(spark, tokens + tokens[11:12] * 500, false_discovery_rate=0.2)
        == expected
    )


def test_random_token_inside_pattern_span_is_not_reported_again(spark):
    (row,) = scan_secrets(
        make_documents(spark, [(1, f'token = "{key("hex", 40, 0)}"')])
    ).collect()
    assert list(map(tuple, row.spans)) == [("assign", 0, 49), ("hex", 9, 49)]


def test_empty_table_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = scan_secrets(make_documents(spark, []))
    assert result_df.isEmpty() and not re.search(
        "Python|Arrow|Pandas", explain_plan(result_df)
    )


def test_query_counts_and_hashes_spans_and_does_not_flag_prose(spark, medium_dir):
    def build_expected_row(doc_id: int, text: str, *_) -> tuple:
        spans = reference_secret_spans(text)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        kinds = [x[0] for x in spans]
        return (
            doc_id,
            *map(kinds.count, RULES),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = [build_expected_row(*row) for row in read_table(medium_dir, "documents")]
    assert_rows_equal(secret_spans(spark, medium_dir), expected)
