"""Tests for detecting verbatim and reparameterized benchmark items. The questions are synthetic."""

import random
import re

import pytest

from factorloom.llm import decontamination
from factorloom.llm.decontamination import (
    contaminated_documents,
    drop_contaminated,
    flag_documents,
    leaked_passages,
)
from tests.llm.corpus import (
    make_documents,
    replace_words,
    frame,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the old market with a basket, and {1} rides {4} {5} along the river to "
    "meet {2} there. How many {5} did they cover together?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", 3, 12, "miles")
DENSE_TEMPLATE = "{0} gave {1} 4 red pens, and {2} gave back 2 of them to {3} on 1 rainy evening at home."
RACE_TEMPLATE = (
    "{0} ran {2} km in {3} hours, {1} ran {4} km in {5} hours, and {0} rested {6} minutes. "
    "Who was faster?"
)
PASSAGE = make_text(1, 40, "bb")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "what gives saffron its colour"),
    (4, "yes or no"),
    (5, None),
    (6, DENSE_TEMPLATE.format("Tom", "Ann", "Ann", "Tom")),
    (2, PASSAGE),
    (7, RACE_TEMPLATE.format("Tom", "Ann", 5, 2, 8, 3, 10)),
    (8, "Who wrote Moby Dick?"),
    (9, "Add 1; 2; 3; 4; 5; 6; 7; 8; 9; 10; 11; 12; 13; 14; 15"),
]
# Case name -> (document text, expected item ID, expected reparameterized flag).
CASES = {
    "verbatim": (
        f"{make_text(2, 30)}. {ORIGINAL_QUESTION} {make_text(3, 30)}",
        1,
        False,
    ),
    "other values": (
        QUESTION_TEMPLATE.format("Mary Jo", "Li", "Mary Jo", "1,250.5", "six", "km"),
        1,
        True,
    ),
    "shouted": (PASSAGE.upper().replace(" ", "!! "), 2, False),
    "one word changed": (replace_words(PASSAGE, 20), 2, False),
    "half quoted": (" ".join(PASSAGE.split()[:20]), 2, False),
    "at the end of a long text": (f"{make_text(4, 200_000)} {PASSAGE}", 2, False),
    "short item": ("So, what gives saffron its colour?", 3, False),
    "consistent names": (DENSE_TEMPLATE.format("Eve", "Bob", "Bob", "Eve"), 6, True),
    "mostly slots": (RACE_TEMPLATE.format("Eve", "Bob", 7, 4, 9, 6, 25), 7, True),
    "a tiny item as the whole text": ("who wrote moby dick", 8, False),
    "a mere row of numbers": ("; ".join(map(str, range(100, 130))), None, None),
    "one name becomes two": (
        DENSE_TEMPLATE.format("Eve", "Bob", "Max", "Eve"),
        None,
        None,
    ),
    "two names become one": (
        DENSE_TEMPLATE.format("Eve", "Eve", "Eve", "Eve"),
        None,
        None,
    ),
    "a few words only": (" ".join(PASSAGE.split()[:10]), None, None),
    "too short to tell": ("Answer yes or no, please.", None, None),
    "unrelated": (make_text(5, 300, "bb"), None, None),
    "empty": ("", None, None),
    "null": (None, None, None),
}


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        frame(spark, items, "item_id bigint, text string"), "doc_id", "key"
    )


@pytest.fixture(scope="module")
def flags(spark):
    docs_df = make_documents(
        spark, [(i, case[0]) for i, case in enumerate(CASES.values())]
    )
    flagged_df = flag_documents(
        with_conflicting_columns(docs_df, "id", "item_id", "best"),
        make_benchmark(spark),
    )
    return dict(zip(CASES, sorted(flagged_df.collect()), strict=True))


@pytest.mark.parametrize("name", CASES)
def test_flags_contaminated_documents(flags, name):
    row, (_, item_id, reparameterized) = flags[name], CASES[name]
    assert (row.item_id, row.reparameterized) == (item_id, reparameterized)
    assert row.contaminated == row.n_items == (item_id is not None)


def test_returns_offsets_of_each_leaked_passage(spark):
    text = f"Größe: {PASSAGE}. {make_text(2, 50)} {PASSAGE}"
    leaks = leaked_passages(
        make_documents(spark, [(1, text)]), make_benchmark(spark)
    ).collect()
    assert [(text[row.start : row.end], row.coverage) for row in leaks] == [
        (PASSAGE, 1.0)
    ] * 2


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (None, ORIGINAL_QUESTION),
        (2, "fine"),
        (2, "fine"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "start")
    clean_df = drop_contaminated(docs_df, make_benchmark(spark))
    assert sorted(clean_df.collect()) == sorted(docs_df.filter("doc_id > 1").collect())


def test_coverage_ties_prefer_verbatim_match_then_smallest_id(spark):
    variant = QUESTION_TEMPLATE.format("Eve", "Bob", "Eve", 5, 9, "km")
    items_df = make_benchmark(
        spark, [(1, variant), (3, ORIGINAL_QUESTION), (2, ORIGINAL_QUESTION)]
    )
    row = flag_documents(
        make_documents(spark, [(1, ORIGINAL_QUESTION)]), items_df
    ).first()
    assert (row.n_items, row.item_id, row.coverage, row.reparameterized) == (
        3,
        2,
        1,
        False,
    )


@pytest.fixture
def join_rows(monkeypatch):
    row_counts = []
    original_gather = decontamination._gather
    monkeypatch.setattr(
        decontamination,
        "_gather",
        lambda matches, drift: row_counts.append(matches.count())
        or original_gather(matches, drift),
    )
    return row_counts


@pytest.mark.parametrize("n_items", [3, 200])
def test_ignores_prompt_shared_by_all_items(spark, join_rows, n_items):
    prompt = make_text(1, 16)
    questions = [f"{prompt} {make_text(100 + i, 4 + i % 20)}" for i in range(n_items)]
    items_df = make_benchmark(spark, enumerate(questions))
    texts = [
        f"{prompt} {make_text(102, 6)}",
        *(f"{prompt} {make_text(i, 30, 'cc')}" for i in range(300)),
    ]
    leaks = leaked_passages(make_documents(spark, enumerate(texts)), items_df).collect()
    assert [(row.doc_id, row.item_id, row.coverage) for row in leaks] == [(0, 2, 1)]
    assert n_items < 200 or join_rows[0] < 50


def test_join_size_is_linear_for_repetitive_text(spark, join_rows):
    items_df = make_benchmark(spark, [(1, "tick tock " * 50)])
    row = flag_documents(
        make_documents(spark, [(1, "tick tock " * 10_000)]), items_df
    ).first()
    assert row.coverage == 1 and join_rows[0] <= 2 * 20_000


def test_variant_detection_matches_reference_matcher(spark):
    rng = random.Random(0)
    names = ["Eve", "Bob", "Li", "Omar", "Ines"]
    units = ["km", "hours", "cups", "euros"]
    placeholders = ["{a}", "{b}", "{c}", "{x} {u}", "{y} {v}"]
    templates = [
        " ".join(
            f"{word} {rng.choice(placeholders)}"
            for word in make_text(seed, 3 + seed % 2).split()
        )
        for seed in range(30)
    ]

    def fill_template(template, consistent):
        values = dict(zip("abcuv", rng.sample(names, 3) + rng.sample(units, 2)))
        numbers = iter(rng.sample(range(1000), 9))

        def replace_placeholder(match):
            if match[1] in "xy":
                return str(next(numbers))
            random_value = rng.choice(names if match[1] in "abc" else units)
            return (
                values[match[1]] if consistent or rng.random() < 0.6 else random_value
            )

        return re.sub(r"\{(.)\}", replace_placeholder, template)

    def is_variant(item, text):
        slot_types = dict.fromkeys(names, "name") | dict.fromkeys(units, "unit")
        item_tokens, doc_tokens = (
            [
                "number" if word.isdigit() else slot_types.get(word, word)
                for word in content.split()
            ]
            for content in (item, text)
        )
        for start in (
            i
            for i in range(len(doc_tokens))
            if doc_tokens[i : i + len(item_tokens)] == item_tokens
        ):
            pairs = {
                pair
                for pair in zip(item.split(), text.split()[start:])
                if pair[0] in slot_types
            }
            mapped_names = [
                replacement for original, replacement in pairs if original in names
            ]
            if len(dict(pairs)) == len(pairs) and len(set(mapped_names)) == len(
                mapped_names
            ):
                return True
        return False

    items = [fill_template(template, True) for template in templates]
    texts = [
        f"{make_text(i, 9, 'cc')} {fill_template(templates[i % 30], False)} fin"
        for i in range(300)
    ]
    expected = {
        (d, i) for d in range(300) for i in range(30) if is_variant(items[i], texts[d])
    }
    leaks_df = leaked_passages(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert {row[:2] for row in leaks_df.collect()} == expected and 100 < len(
        expected
    ) < 270


def test_empty_tables(spark):
    assert (
        flag_documents(make_documents(spark, []), make_benchmark(spark)).collect() == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, PASSAGE)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_sample_document_flags_match_substring_search(spark):
    docs_df = spark.read.parquet(f"{get_sample_dir()}/documents.parquet")
    items_df = spark.read.parquet(f"{get_sample_dir()}/benchmark.parquet")
    passages = [row.text.casefold() for row in items_df.collect()]
    casefolded_texts = {row.doc_id: row.text.casefold() for row in docs_df.collect()}
    expected = {
        i
        for i, text in casefolded_texts.items()
        if any(passage in text for passage in passages)
    }
    flagged_df = contaminated_documents(spark, get_sample_dir()).filter("contaminated")
    assert expected and {row.doc_id for row in flagged_df.collect()} == expected
