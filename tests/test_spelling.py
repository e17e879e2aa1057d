"""Test the edit-distance join against a brute-force comparison of all pairs."""

import random
import string
from functools import cache

from stowline.operators import spelling
from stowline.operators.sizing import local_frame
from stowline.plans.documents import unknown_name_suggestions
from tests.support import (
    assert_rows_equal,
    receipt_text,
    measure_shuffle_bytes,
    write_tables,
)

ALPHABET = "abñé \U0001f4e6"


@cache
def edits(left: str, right: str, allowed: int = 2) -> int:
    """Return the Levenshtein distance, or some value above ``allowed`` if it exceeds that limit."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not (left and right and allowed):
        return max(len(left), len(right))
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(edits(*pair, allowed - 1) for pair in suffix_pairs)


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def make_text_dfs(spark, *text_lists):
    return [
        local_frame(spark, enumerate(texts), "id long, text string")
        for texts in text_lists
    ]


def assert_finds_all_matches(spark, probes, targets, **options):
    expected = [
        (probe_id, target_id, edits(probe, target))
        for probe_id, probe in enumerate(probes)
        for target_id, target in enumerate(targets)
        if edits(probe, target) <= 2
    ]
    matches_df = spelling.find_similar_pairs(
        *make_text_dfs(spark, probes, targets), **options
    )
    assert_rows_equal(
        matches_df.select("probe_id", "target_id", "edit_distance"), expected
    )


def test_finds_all_matches_at_any_length(spark):
    rng = random.Random(3)
    targets = [
        "".join(rng.choices(ALPHABET, k=length)) for length in [*range(40), 77, 300]
    ]
    assert_finds_all_matches(
        spark, sorted({add_typos(target, rng) for target in targets * 8}), targets
    )


def test_finds_all_matches_when_every_block_is_subdivided(spark):
    rng = random.Random(3)
    targets = ["".join(rng.choices(ALPHABET, k=length)) for length in range(40)]
    probes = sorted({add_typos(target, rng) for target in targets * 8})
    assert_finds_all_matches(spark, probes, targets, pair_cost=1000)


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(4)
    prefix = "tornillo autorroscante galvanizado de cabeza hexagonal "
    targets = [f"{prefix}{rng.randrange(10**8):08d}" for _ in range(400)]
    probes = [prefix + add_typos(target[-8:], rng) for target in targets]
    assert_finds_all_matches(spark, probes, targets)
    num_candidates = spelling.find_candidate_pairs(
        *make_text_dfs(spark, probes, targets)
    ).count()
    assert num_candidates < 5 * len(probes)


def test_any_two_edits_preserve_a_blocking_key(spark):
    def generate_single_edits(text: str) -> set[str]:
        positions = range(len(text) + 1)
        operations = [("", 1), ("#", 0), ("#", 1)]
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos in positions
            for inserted, num_deleted in operations
        }

    targets = [
        string.ascii_letters[-length:] for length in (1, 4, 8, 12, 17, 24, 29, 40)
    ]
    probes = {
        probe
        for target in targets
        for variant in generate_single_edits(target)
        for probe in generate_single_edits(variant)
    }
    assert_finds_all_matches(spark, sorted(probes), targets, pair_cost=1)


def test_target_matches_probes_with_common_and_selective_blocking_keys(spark):
    targets = [
        f"tornillo autorroscante galvanizado, serie nro {n:02d}" for n in range(100)
    ]
    # The first two probes share a blocking key with every target; the last preserves only the
    # key that contains its serial number.
    probes = [
        targets[7][:-1],
        f"x{targets[7][1:]}",
        f"x{targets[7][1:4]}x{targets[7][5:]}",
    ]
    assert_finds_all_matches(spark, probes, targets)


def test_shuffles_few_keys_per_product_name(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    names = ["".join(rng.choices(string.ascii_lowercase, k=30)) for _ in range(10_000)]
    data_dir = write_tables(
        tmp_path,
        products=[(n, name, "Ropa") for n, name in enumerate(names)],
        receipt_texts=[(name, receipt_text(name[1:])) for name in names[:200]],
    )
    expected = [(name[1:], 1, n, 1) for n, name in enumerate(names[:200])]

    def run_query() -> None:
        assert_rows_equal(unknown_name_suggestions(spark, data_dir), expected)

    assert measure_shuffle_bytes(spark, run_query) < 500 * len(names)


def test_suggestions_handle_null_empty_and_duplicate_rows(spark, tmp_path):
    # The misspelled names are synthetic test data.
    input_names = ["BOTAS", "Botaz", "Botaz", "Gora", "Sandalia", "x", "Paraguas"]
    products = [
        (2, "Botas"),
        (2, "Botas"),
        (2, "Gorra"),
        (1, "botas"),
        (3, None),
        (4, ""),
    ]
    data_dir = write_tables(
        tmp_path,
        products=[(*product, "Ropa") for product in [*products, (None, "Sandalias")]],
        receipt_texts=[
            ("scan", text) for text in [None, "", *map(receipt_text, input_names)]
        ],
    )
    matched = [
        ("BOTAS", 1, 1, 0),
        ("Botaz", 2, 1, 1),
        ("Gora", 1, 2, 1),
        ("x", 1, 4, 1),
    ]
    unmatched = [("Sandalia", 1, None, None), ("Paraguas", 1, None, None)]
    assert_rows_equal(unknown_name_suggestions(spark, data_dir), matched + unmatched)
