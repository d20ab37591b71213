"""Passage deduplication using sliding windows of lines (based on Raffel et al. 2020).

Each window of consecutive lines (three by default) is hashed to 128 bits. Its first occurrence in
the corpus, ordered by document id and line number, is kept; the lines of later occurrences are
removed. Only hashes and positions are aggregated, and only texts that may lose lines are shuffled
for the join with the spans to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from pricewright.llm.frames import AliasedFrame
from pricewright.llm.skew import with_group_totals
from pricewright.operators.joins import split_by_bloom_filter
from pricewright.sources.workspace import Workspace

_PADDING = " \t\r\x0b\x0c"


def _document_key(doc_id: Column, text: Column) -> Column:
    """Build a composite key that identifies and orders documents, even with null or duplicate ids."""
    return struct(doc_id.alias("id"), xxhash64(text).alias("content"))


def _hash_line_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``document``, zero-based start ``line`` and ``window`` hash of each non-blank window."""
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_PADDING))
    )

    def hash_window(start: Column) -> Column:
        passage = array_join(F.slice("lines", start + 1, width), "\n")
        return when(octet_length(passage) >= width, unhex(md5(passage)))

    lines = texts.select("document", trimmed_lines.alias("lines"))
    last_start = size("lines") - width
    hashes = when(last_start >= 0, transform(sequence(lit(0), last_start), hash_window))
    windows = lines.select("document", posexplode(hashes).alias("line", "window"))
    return windows.filter(col("window").isNotNull())


def _merge_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into inclusive line ranges. ``starts`` must be sorted."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > width, lit(True))

    first_starts = F.filter(starts, lambda start, i: has_gap(get(starts, i - 1), start))
    last_starts = F.filter(starts, lambda start, i: has_gap(start, get(starts, i + 1)))
    return zip_with(
        first_starts,
        last_starts,
        lambda a, b: struct(a.alias("first_line"), (b + width - 1).alias("last_line")),
    )


def remove_repeated_lines(
    docs: DataFrame, *, width: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove duplicate line windows from the texts, keeping the first occurrence. No rows are dropped.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based line numbers).
    Lines are split on line feeds and compared after trimming ASCII whitespace. Entirely blank windows
    never count as duplicates. Duplicates within a single document are also removed.

    Null texts stay null and have 0 lines. Texts with fewer than ``width`` lines are unchanged, and
    texts that lose every line become empty. Null ids sort first. Rows with the same id and text count
    as one document and get the same result; rows that share only the id are ordered by text hash.
    """
    if width < 1:
        raise ValueError(f"A window needs at least one line, not {width}.")
    aliased = AliasedFrame(docs)
    texts = aliased.table.withColumns(
        {
            "document": _document_key(aliased[id_col], aliased[text_col]),
            "text": aliased[text_col],
        }
    )
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        position = struct("document", "line")
        windows = workspace.store(
            _hash_line_windows(texts, width).select("window", position.alias("place"))
        )
        occurrences = with_group_totals(
            windows, "window", "place", {"first": (F.min, col("place"))}
        )
        duplicates = occurrences.filter(col("place") != col("first")).select("place.*")
        starts = duplicates.groupBy("document").agg(
            sort_array(collect_set("line")).alias("starts")
        )
        removals = workspace.keep(
            starts.select("document", _merge_spans(col("starts"), width).alias("spans"))
        )

    spans = coalesce("spans", array().cast(removals.schema["spans"].dataType))
    removed_indices = flatten(
        transform(spans, lambda span: sequence(span["first_line"], span["last_line"]))
    )
    candidates, unaffected = split_by_bloom_filter(
        texts.drop("text"), removals, "document"
    )
    joined = candidates.join(removals, "document", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    annotated = joined.withColumns(
        {"lines": split(aliased[text_col], "\n"), "covered": removed_indices}
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "covered")
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    outputs = {
        text_col: when(size("covered") > 0, deduplicated_text).otherwise(
            aliased[text_col]
        ),
        "n_lines": coalesce(array_size("lines"), lit(0)),
        "n_removed": size("covered"),
        "removed_spans": spans,
    }
    return aliased.restore(annotated, outputs)
