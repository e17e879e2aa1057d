import math
from collections import Counter

import pytest

from stowline.llm.mixing import MixConfig, mix, plan_mix
from stowline.llm.queries import source_mix
from tests.llm.corpus import (
    make_documents,
    collect_without_extra_columns,
    random_text,
    split_words,
)
from tests.support import assert_rows_equal, read_table

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def get_source_targets(spark, sizes: dict, config: MixConfig = MixConfig()) -> dict:
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan = plan_mix(make_documents(spark, rows, SOURCE_DOCS_SCHEMA), config)
    return dict(plan.select("source", "target").collect())


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sizes = dict.fromkeys([None, "b", "😀", "￿", "B", ""], 160)
    assert get_source_targets(spark, sizes) == {
        "": 300,
        "B": 120,
        "b": 60,
        "￿": 300,
        "😀": 120,
        None: 60,
    }


def test_excess_over_repeat_cap_is_fully_redistributed(spark):
    # Source b only exceeds the 3x repeat cap after receiving its share of source a's excess.
    targets = get_source_targets(spark, {"a": 10, "b": 100, "c": 890, "d": 0})
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 670, "d": 0})


def test_named_weights_exclude_unlisted_sources_even_if_target_volume_is_not_met(spark):
    sizes = {"a": 100, None: 100, "c": 200}
    weights = {"a": 3, None: 1, "absent": 9}
    assert get_source_targets(spark, sizes, MixConfig(weights, volume=0.5)) == {
        "a": 150,
        None: 50,
        "c": 0,
    }
    assert get_source_targets(spark, sizes, MixConfig(weights, volume=9)) == {
        "a": 300,
        None: 300,
        "c": 0,
    }


def test_copies_are_floor_or_ceil_of_sampling_rate_and_totals_match_targets(spark):
    rows = [(n, random_text(5 + n % 7, n), "abcccc"[n % 6]) for n in range(12_000)]
    plan = plan_mix(make_documents(spark, rows, SOURCE_DOCS_SCHEMA)).collect()
    sampled_words = Counter()
    for row in plan:
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
        )
        sampled_words[row.source] += row.copies * row.size
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.05
    )
    assert_rows_equal(
        plan_mix(make_documents(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(3)),
        plan,
    )


def test_multiple_trials_reduce_error_for_small_skewed_sources_and_preserve_sampling_rate(
    spark,
):
    rows = [(n, "w " * (1 + n // 100) ** 2, f"s{n % 100}") for n in range(3000)]
    docs = make_documents(spark, rows, SOURCE_DOCS_SCHEMA)

    def compute_max_error_and_sampling_rate(trials: int) -> tuple[float, float]:
        plan = plan_mix(docs, MixConfig([1], volume=0.3, trials=trials)).collect()
        target_ratios = Counter()
        for row in plan:
            target_ratios[row.source] += row.copies * row.size / row.target
        return max(abs(x - 1) for x in target_ratios.values()), sum(
            x.copies for x in plan
        ) / len(plan)

    (single_trial_error, _), (multi_trial_error, rate) = map(
        compute_max_error_and_sampling_rate, (1, MixConfig().trials)
    )
    assert (
        multi_trial_error < 0.05
        and single_trial_error > 0.5
        and rate == pytest.approx(0.3, abs=0.02)
    )


def test_mix_replicates_full_rows_according_to_plan(spark):
    rows = [(n, random_text(10, n), "abc"[n % 3]) for n in range(60)]
    rows += [
        (None, "no id", "a"),
        (60, None, "a"),
        (61, "", "empty"),
        (62, random_text(50_000, 0), None),
    ]
    docs = make_documents(spark, rows + rows[:1], SOURCE_DOCS_SCHEMA)
    planned_copies = Counter()
    for row in plan_mix(docs).collect():
        planned_copies[row.doc_id] += row.copies
    assert (
        planned_copies[None],
        planned_copies[0],
        planned_copies[60],
        planned_copies[61],
    ) == (3, 6, 3, 0)
    assert Counter(collect_without_extra_columns(mix(docs), docs)) == Counter(
        {x: planned_copies[x[0]] for x in rows}
    )


def test_empty_input_returns_empty_output(spark):
    docs = make_documents(spark, [], SOURCE_DOCS_SCHEMA)
    assert plan_mix(docs).isEmpty() and not collect_without_extra_columns(
        mix(docs), docs
    )


def test_query_sizes_are_word_counts_and_targets_sum_to_corpus_size(spark, sample_dir):
    sizes = {
        row[0]: len(split_words(row[1])) for row in read_table(sample_dir, "documents")
    }
    rows = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum({x.source: x.target for x in rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert all(row.taken <= 3 * row.size for row in rows)
