"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm.personal_data import find_personal_data, fit_tagger, tag
from stowline.llm.personal_examples import synthesize_examples, generate_weak_examples
from stowline.llm.personal_features import Tokens
from stowline.llm.personal_patterns import PATTERN_KINDS, pattern_spans
from stowline.llm.queries import personal_data_spans
from stowline.llm.skip_chain import Potentials, TokenGraph, compute_marginals
from tests.llm.corpus import make_documents, random_text
from tests.support import assert_rows_equal, read_table

FILLER_TEXT = random_text(300, "between")


def make_sentences(seed: int) -> str:
    return " ".join(f"{random_text(3 + n, (seed, n)).capitalize()}." for n in range(8))


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_card_number(digits: list[int]) -> bool:
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", lambda x: is_card_number(extract_digits(x))),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 9 <= len(extract_digits(x)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(
        synthesize_examples([make_sentences(n) for n in range(200)], 2600, seed=0)
    )


def extract_mentions(tagger, text: str) -> list[tuple[str, str]]:
    (spans,) = tag(Tokens(pa.array([text])), tagger)
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"@.-+ a0é(", "b.c", "1.", "255.", "256", "4111 1111 ", "1111"]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert pattern_spans("".join(parts)) == reference_pii_spans("".join(parts))


@pytest.mark.parametrize("run", ["a", "1", "a@", "1.", "+1"])
def test_patterns_run_in_linear_time_on_long_repetitive_input(run):
    assert "email" in {
        span.kind for span in pattern_spans(run * 200_000 + ".1.1.1 x@y.z")
    }


@pytest.mark.parametrize(("edges", "tolerance"), [(3, 0.01), (5, 0.05)])
def test_marginals_approximate_exact_inference_on_chain_and_loopy_graphs(
    edges, tolerance
):
    rng = np.random.default_rng(0)
    edge_list = np.array(
        [(0, 1, 0), (1, 2, 0), (2, 3, 0), (0, 2, 1), (1, 3, 1)][:edges]
    )
    potentials = Potentials(rng.normal(size=(3, 4)), 0.7 * rng.normal(size=(2, 3, 3)))
    exact = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        pairwise = sum(
            potentials.pairwise[kind, labels[a], labels[b]] for a, b, kind in edge_list
        )
        exact[labels, range(4)] += np.exp(
            potentials.unary[labels, range(4)].sum() + pairwise
        )
    marginals = compute_marginals(
        TokenGraph(np.arange(4)[None], *edge_list.T), potentials
    )
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


@pytest.mark.parametrize(
    ("evidence", "kind", "mention"),
    [
        ("ask Dr. Quennell about", "name", "Quennell"),
        ("it says Name: Orla Quennell and", "name", "Quennell"),
        ("write to orla.quennell@example.org or", "name", "Orla Quennell"),
        ("ring +1 (202) 555-0147 or", "phone", "555-0147"),
        ("paid by 4111111111111111 and", "card", "****1111"),
    ],
)
def test_mention_requires_evidence_in_same_document(tagger, evidence, kind, mention):
    assert (kind, mention) in extract_mentions(
        tagger, f"{evidence} {FILLER_TEXT} {mention} {FILLER_TEXT}"
    )
    assert (kind, mention) in extract_mentions(
        tagger, f"😀 {FILLER_TEXT} {mention} {FILLER_TEXT} {evidence}"
    )
    assert (
        tag(
            Tokens(pa.array([evidence, f"{FILLER_TEXT} {mention} {FILLER_TEXT}"])),
            tagger,
        )[1]
        == []
    )


@pytest.mark.parametrize(
    "text",
    [
        "def find(self, name) Called when the look-up fails, and then Called again",
        "if there is no such name, KeyError is raised, and that KeyError has to be caught",
        "it is bound to the name. See the next part, or else See the index",
        "you can call str.format with a wild card e.g. a star, as str.format allows",
        "buy " + 500 * "Cheap " + "today",
    ],
)
def test_technical_prose_and_repeated_capitalized_words_are_not_tagged(tagger, text):
    assert extract_mentions(tagger, text) == []


def test_tagger_meets_precision_and_recall_targets_on_held_out_examples(tagger):
    examples = synthesize_examples(
        [make_sentences(n) for n in range(200, 300)], 520, seed=1
    )
    tagged = tag(Tokens(pa.array([example.text for example in examples])), tagger)
    regex_spans = {
        (n, span)
        for n, (text, _) in enumerate(examples)
        for span in pattern_spans(text)
    }
    predicted = {
        (n, span) for n, spans in enumerate(tagged) for span in spans
    } - regex_spans
    expected = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    } - regex_spans
    assert len(predicted & expected) >= max(0.97 * len(predicted), 0.9 * len(expected))


def test_edge_case_rows_are_preserved_and_long_texts_are_not_truncated(spark, tagger):
    long_text = f"ask Dr. Quennell {random_text(100_000, 0)} Quennell said"
    rows = [(None, None), (1, ""), (2, "!"), *[(3, "10.0.0.1")] * 2, (4, long_text)]
    actual = find_personal_data(make_documents(spark, rows), tagger).collect()
    name_spans = [("name", 8, 16), ("name", len(long_text) - 13, len(long_text) - 5)]
    expected = [
        (None, []),
        (1, []),
        (2, []),
        *[(3, [("ip", 0, 8)])] * 2,
        (4, name_spans),
    ]
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.spans))) for row in actual], expected
    )


def test_empty_table_supports_training_and_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert find_personal_data(
        docs, fit_tagger(generate_weak_examples(docs, 100))
    ).isEmpty()


def test_query_includes_pattern_spans_and_does_not_flag_clean_documents(
    spark, medium_dir
):
    texts = {doc_id: text for doc_id, text, *_ in read_table(medium_dir, "documents")}
    for row in personal_data_spans(spark, medium_dir).collect():
        spans = reference_pii_spans(texts.pop(row.doc_id))
        serialized = ["%s:%d:%d" % span for span in spans]
        assert row[1:5] == tuple(map([span[0] for span in spans].count, PATTERN_KINDS))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            spans
        )
    assert not texts
