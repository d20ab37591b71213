import re

import pytest

from pricewright.llm import reports
from pricewright.llm.decontamination import drop_contaminated, find_leaks, flag_leaks
from pricewright.sources.tables import read_table, create_small_table
from tests.llm import corpus

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} buys {1} of flour at the market and hands {2} over to {3}. How much flour does {4} still have "
    "when {5} gets home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "12 kg", "5 kg", "Ada", "Tom", "he")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Why do zebras have stripes?"),
    (3, "Yes."),
    (4, None),
    (5, ORIGINAL_QUESTION),
    (None, "a b c d e"),
]
TEXTS = {
    "verbatim": f"{corpus.generate_text(1, 50_000)} {ORIGINAL_QUESTION} {corpus.generate_text(2, 20)}",
    "shouted": ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
    "other_values": QUESTION_TEMPLATE.format(
        "Mary Ann", "1,250.5 pounds", "twenty five pounds", "Li", "Mary Ann", "she"
    ),
    "half": " ".join(ORIGINAL_QUESTION.split()[:15]),
    "short_item": "So why do zebras have stripes, really?",
    "inconsistent": QUESTION_TEMPLATE.format(
        "Bob", "7 kg", "2 miles", "Bob", "Eve", "she"
    ),
    "fragment": "He buys 3 kg of flour at the market and walks away.",
    "unrelated": "Yes. " + corpus.generate_text(3, 300),
    "split_start": "Why do zebras",
    "split_end": "have stripes?",
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def docs(spark):
    records = [
        *enumerate(TEXTS.values()),
        (2, TEXTS["other_values"]),
        (None, ORIGINAL_QUESTION),
    ]
    return corpus.with_clashing_columns(
        create_small_table(spark, records, "doc_id long, text string")
    )


@pytest.fixture(scope="module")
def leaks(spark, docs):
    return find_leaks(
        docs, create_small_table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


def test_detects_only_copies_and_consistent_variants(leaks):
    actual = {
        (list(TEXTS)[row.doc_id], row.item_id): row[2:]
        for row in leaks.filter("item_id < 5").collect()
    }
    assert actual == {
        ("verbatim", 1): (1.0, False),
        ("shouted", 1): (1.0, False),
        ("other_values", 1): (1.0, True),
        ("half", 1): (pytest.approx(15 / 27), False),
        ("short_item", 2): (1.0, False),
    }


def test_flags_or_drops_contaminated_rows_and_preserves_columns(docs, leaks):
    flagged_df = flag_leaks(docs, leaks)
    by_id = {
        row.doc_id: (row.contaminated, row.n_items, row.item_id)
        for row in flagged_df.collect()
    }
    assert (by_id[0], by_id[4], by_id[5], by_id[None]) == (
        (True, 2, 1),
        (True, 1, 2),
        *[(False, 0, None)] * 2,
    )
    assert flagged_df.count() == docs.count()
    corpus.assert_clashing_columns_preserved(flagged_df)
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns and {
        row.doc_id for row in clean_df.collect()
    } == {*range(5, 12), None}


def test_detects_items_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (corpus.generate_text(seed, 30) for seed in (11, 12, 13))
    items_df = create_small_table(
        spark,
        [(None, text_a), *[(7, text_b)] * 500, (7, text_c), (None, text_c)],
        "item_id long, text string",
    )
    docs_df = corpus.texts_table(
        spark,
        [text_a, f"{text_b} {text_c[:120]}", text_c, corpus.generate_text(14, 30)],
    )
    flagged_df = (
        flag_leaks(docs_df, find_leaks(docs_df, items_df))
        .orderBy("doc_id")
        .select("n_items", "item_id", "coverage")
    )
    assert flagged_df.collect() == [
        (1, None, 1.0),
        (2, 7, 1.0),
        (2, 7, 1.0),
        (0, None, 0.0),
    ]


def test_detects_variants_of_items_with_many_template_slots(spark):
    # Synthetic benchmark questions, plus synthetic texts that contain them or only resemble them.
    template = "{} ran {} km in {} minutes, {} ran {} km in {} minutes, {} ran {} km in {} minutes. Who is fastest?"
    variants = {
        template.format("Tom", 5, 30, "Ada", 7, 45, "Bob", 3, 20): template.format(
            "Li", 8, 50, "Eve", 2, 11, "Max", 9, 61
        ),
        "Convert 5 km to miles.": "Convert 12 kg to pounds.",
        "Add 5 km, 300 m, 20 cm and 7 mm to 2 miles.": "Add 1 kg, 40 g, 6 mg and 9 oz to 3 pounds.",
        "Find the 1 m 2 m 3 m 4 m 5 m 6 m sum in cm": "Find the 9 g 8 g 7 g 6 g 5 g 4 g sum in kg",
        "What is the sum of 1 m, 2 m, 3 m, 4 m, 5 m, 6 m?": "What is the sum of 9 g, 8 g, 7 g, 6 g, 5 g, 4 g?",
    }
    other_texts = [
        "so 12 kg + 5 kg it is",
        "it took 2 hours 10 minutes",
        "Add 1 kg, 40 g, 6 mg and 9 oz of salt.",
        "Li swam 8 km in 50 minutes, Eve swam 2 km in 11 minutes, Max swam 9 km in 61 minutes. Who is tired?",
        "Li ran 8 km in 50 hours, Li ran 2 miles in 11 days, Li ran 9 feet in 61 weeks. Who is fastest?",
    ]
    variant_texts = [
        f"{padding} {text} {padding}"
        for padding in ("", corpus.generate_text(4, 20))
        for text in variants.values()
    ]
    items_df = create_small_table(
        spark, enumerate([*variants, "12 kg + 5 kg"]), "item_id long, text string"
    )
    actual = find_leaks(
        corpus.texts_table(spark, [*variant_texts, *other_texts]), items_df
    ).collect()
    expected = [
        (doc_id, doc_id % len(variants), 1.0, True)
        for doc_id in range(len(variant_texts))
    ]
    assert sorted(map(tuple, actual)) == [
        *expected,
        (len(variant_texts), len(variants), 1.0, False),
    ]


def test_empty_benchmark_returns_no_leaks(spark, docs):
    assert (
        find_leaks(
            docs, create_small_table(spark, [], "item_id long, text string")
        ).count()
        == 0
    )


def test_contamination_report_matches_13_gram_overlap(spark, small_data):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_table(spark, small_data, "benchmark").collect()
        )
    )
    doc_rows = read_table(spark, small_data, "documents").collect()
    expected = {
        row.doc_id: bool(extract_ngrams(row.text) & benchmark_ngrams)
        for row in doc_rows
    }
    actual = reports.benchmark_contamination(spark, small_data).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected and any(
        expected.values()
    )
