import zlib

import pytest

from stowline.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from stowline.llm.queries import predicted_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    collect_without_extra_columns,
    random_text,
)
from tests.support import assert_rows_equal, read_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (n, random_text(80, n, lang), lang) for lang in SYLLABLES for n in range(40)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
    ]
    return fit_dictionaries(
        make_documents(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


def predict_languages(spark, dictionaries, *texts: str | None) -> list[tuple]:
    predictions = identify_languages(
        make_documents(spark, enumerate(texts)), dictionaries
    )
    return [(row.lang_pred, row.rejected) for row in sorted(predictions.collect())]


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(
    spark, dictionaries
):
    texts = [random_text(20, "new", lang) for lang in SYLLABLES]
    noisy_texts = [text.upper().replace(" ", "!! | ") for text in texts]
    assert set(dictionaries) == set(SYLLABLES)
    assert predict_languages(spark, dictionaries, *texts, *noisy_texts) == 2 * [
        (x, False) for x in SYLLABLES
    ]


def test_long_text_is_classified_without_truncation(spark, dictionaries):
    text = f"{random_text(20_000, 0, 'north')} {random_text(80_000, 0, 'south')}"
    assert predict_languages(spark, dictionaries, text) == [("south", False)]


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    actual = predict_languages(spark, dictionaries, None, "", "12 ?! ²", "未知的语言")
    assert actual == 3 * [("und", True)] + [(next(iter(dictionaries)), True)]


def test_single_dictionary_can_reject_and_no_dictionaries_yield_undetermined(
    spark, dictionaries
):
    east_only = {"east": dictionaries["east"]}
    texts = [random_text(30, 0, "east"), random_text(30, 0, "south")]
    assert predict_languages(spark, east_only, *texts) == [
        ("east", False),
        ("east", True),
    ]
    no_dictionaries = fit_dictionaries(make_documents(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, no_dictionaries, "a", "1") == [
        ("und", False),
        ("und", True),
    ]


def test_training_sample_is_bounded_and_independent_of_row_order_and_duplicates(spark):
    first = fit_dictionaries(
        make_documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), 3, excerpt_chars=50
    )
    second = fit_dictionaries(
        make_documents(spark, 3 * TRAINING_ROWS[::-1], LABELLED_SCHEMA),
        3,
        excerpt_chars=50,
    )
    assert list(first.items()) == list(second.items()) and len(first["north"]) < 160


def test_only_rejected_rows_are_dropped(spark, dictionaries):
    valid_rows = [(None, random_text(30, 1)), *[(1, random_text(30, 2, "east"))] * 2]
    docs = make_documents(spark, [*valid_rows, (2, None), (3, "未知")])
    empty_docs = make_documents(spark, [])
    assert_rows_equal(
        collect_without_extra_columns(drop_unidentified(docs, dictionaries), docs),
        valid_rows,
    )
    assert not collect_without_extra_columns(
        drop_unidentified(empty_docs, dictionaries), empty_docs
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_table(medium_dir, "documents")
    }
    rows = predicted_languages(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {x.doc_id for x in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )
    assert sum(row.rejected for row in rows) <= 0.01 * len(labels)
    assert all(0 <= row.score <= 1 for row in rows)
