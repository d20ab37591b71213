import random

from pricewright.llm import reports
from pricewright.llm.line_dedup import remove_repeated_lines
from pricewright.sources.tables import read_table, create_small_table
from tests.llm import corpus


def reference_deduplicate_lines(texts: dict[int, str | None]) -> dict[int, str | None]:
    seen_windows, deduped_texts = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(line.strip(" \t\r\v\f") for line in lines[start : start + 3])
            if window in seen_windows and any(window):
                duplicate_indices |= {start, start + 1, start + 2}
            seen_windows.add(window)
        deduped_texts[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return deduped_texts


def test_removes_later_duplicate_windows_and_merges_overlapping_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n b\r\nc\nd\ny\nb\nc\nd",
        "a\nb\nc",
        "a\nb",
        None,
        "",
        "\n\n\n\n\n",
    ]
    actual = (
        remove_repeated_lines(corpus.texts_table(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["a\nb\nc\nd", "x\ny", "", *texts[3:]]
    assert [(row.n_lines, row.n_removed) for row in actual] == [
        (4, 0),
        (9, 7),
        (3, 3),
        (2, 0),
        (0, 0),
        (1, 0),
        (6, 0),
    ]
    assert actual[1].removed_spans == [(1, 4), (6, 8)] and actual[0].removed_spans == []


def test_matches_brute_force_on_random_skewed_and_long_texts(spark):
    rng = random.Random(3)
    texts = [
        "\n".join(rng.choices(["", " ", *"abcdef"], k=rng.randint(0, 12)))
        for _ in range(200)
    ]
    texts += [f"{i}\nhot\nhotter\nhottest" for i in range(100)]
    texts.append("\n".join(str(rng.randrange(30)) for _ in range(40_000)))
    actual = remove_repeated_lines(
        corpus.texts_table(spark, texts).repartition(3)
    ).collect()
    assert {row.doc_id: row.text for row in actual} == reference_deduplicate_lines(
        dict(enumerate(texts))
    )


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(spark):
    edge_cases = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "d\ne\nf"), (0, "d\ne\nf\ng")]
    docs_df = corpus.with_clashing_columns(
        create_small_table(spark, edge_cases, "doc_id long, text string")
    )
    deduped_df = remove_repeated_lines(docs_df)
    assert sorted(row.text for row in deduped_df.collect()) == [
        "a\nb\nc",
        "a\nb\nc",
        "d\ne\nf",
        "g",
    ]
    corpus.assert_clashing_columns_preserved(deduped_df)
    assert remove_repeated_lines(corpus.texts_table(spark, [])).count() == 0


def test_line_dedup_report_matches_brute_force(spark, small_data):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small_data, "documents").collect()
    }
    actual = {
        row.doc_id: row.text
        for row in reports.documents_without_repeats(spark, small_data).collect()
    }
    assert actual == reference_deduplicate_lines(texts) != texts
