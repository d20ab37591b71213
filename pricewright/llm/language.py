"""Compression-based language identification (based on Benedetto, Caglioti and Loreto 2002).

Each language is modelled by a text sample, used as a Zstandard raw-content dictionary. The predicted
language is the one whose dictionary compresses the text best. A prediction is rejected if its margin
over the runner-up is too small.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from pricewright.llm.frames import AliasedFrame, select_aliased
from pricewright.llm.words import pieces
from pricewright.session import ship_package
from pricewright.sources.tables import create_small_table

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_PASSAGE_CHARACTERS = 256
_DOCUMENTS_PER_LANGUAGE = 1000
# Compress long texts in blocks; otherwise matches within the text would outweigh dictionary matches.
_BLOCK_BYTES = 4096
# Zstandard stores incompressible input as is, regardless of the dictionary. This padding always compresses.
_FILLER = bytes(32)
# A negative level disables entropy coding of literals, so every dictionary match reduces the size.
_LEVEL, _SHORTEST_MATCH, _HASH_BITS = -1, 5, 17
_NON_LANGUAGE_BYTES = bytes(
    code for code in range(128) if not chr(code).isalpha() and not chr(code).isspace()
)
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def _extract_words(text: bytes) -> list[str]:
    """Strip ASCII digits and punctuation, then split the text into lowercase words."""
    return (
        text.translate(None, _NON_LANGUAGE_BYTES)
        .decode(errors="ignore")
        .lower()
        .split()
    )


def _iter_weighted_blocks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield a text's words as ``(weight, block)`` pairs; each word's weights sum to its count.

    Repeated words compress equally well in every language, so no block contains a word twice.
    Instead, a word appears in one block for each set bit of its count.
    """
    counts, weight = Counter(_extract_words(text)), 1
    while counts:
        if words := [word for word, count in counts.items() if count & 1]:
            content = f" {' '.join(words)} ".encode()
            for start in range(0, len(content), _BLOCK_BYTES):
                yield weight, content[start : start + _BLOCK_BYTES] + _FILLER
        counts, weight = {
            word: count >> 1 for word, count in counts.items() if count > 1
        }, 2 * weight


def _compute_compressed_sizes(
    compressor: zstandard.ZstdCompressor, texts: list[list[tuple[int, bytes]]]
) -> list[int]:
    """Return the weighted compressed size of each text's blocks, counting the fixed block overhead once."""
    compress = compressor.compress
    overhead = len(compress(b"  " + _FILLER))
    return [
        overhead
        + sum(
            weight * max(len(compress(block)) - overhead, 0) for weight, block in text
        )
        for text in texts
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(dictionary),
        min_match=_SHORTEST_MATCH,
        hash_log=_HASH_BITS,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.rjust(len(_FILLER)), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _predict_batches(
    dictionaries: Mapping[str, bytes], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    languages = list(dictionaries)
    compressors = [
        _build_compressor(content) for content in (*dictionaries.values(), b"")
    ]

    def select_language(sizes: list[int]) -> tuple[str, float]:
        best_index = sizes.index(min(sizes[:-1]))
        best_size = sizes.pop(best_index)
        runner_up_size = min(sizes)
        return languages[best_index], max(0.0, 1 - best_size / runner_up_size)

    def predict(texts: pa.Array) -> Iterator[tuple[str, float]]:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        text_blocks = [
            list(_iter_weighted_blocks(text or b""))
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        # Process one dictionary at a time to keep its tables in the CPU cache.
        sizes = [
            _compute_compressed_sizes(compressor, text_blocks)
            for compressor in compressors
        ]
        for has_letter, *text_sizes in zip(letter_mask, *sizes):
            yield (
                select_language(text_sizes)
                if has_letter and languages
                else (UNDETERMINED, 0.0)
            )

    for batch in batches:
        yield pa.array(
            [pred for chunk in pieces(batch) for pred in predict(batch[chunk])],
            _PREDICTION_TYPE,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    def identify(
        self, docs: DataFrame, *, min_margin: float = MIN_MARGIN, text_col: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected``, computed from the full text without a shuffle.

        Every occurrence of a word counts, so each part of a multilingual text is weighted by its length.

        The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the best
        alternative, including no dictionary. Rows scoring below ``min_margin`` are rejected but keep
        their prediction. Ties go to the first language in code point order. If the text is null or has
        no letters, or the model has no languages, the row is labelled ``und``, scored 0 and rejected.
        """
        aliased = AliasedFrame(docs)
        predictions = self._judged(aliased, min_margin, text_col)
        outputs = {name: col("verdict")[name] for name in _PREDICTION_TYPE.names}
        return aliased.restore(predictions, {**outputs, "rejected": col("rejected")})

    def drop_rejected(
        self, docs: DataFrame, *, min_margin: float = MIN_MARGIN, text_col: str = "text"
    ) -> DataFrame:
        """Filter out the rows that ``identify`` rejects, leaving the rest unchanged."""
        aliased = AliasedFrame(docs)
        return aliased.restore(
            self._judged(aliased, min_margin, text_col).filter(~col("rejected"))
        )

    def _judged(
        self, docs: AliasedFrame, min_margin: float, text_col: str
    ) -> DataFrame:
        spark = docs.table.sparkSession
        ship_package(spark)
        dictionaries = spark.sparkContext.broadcast(
            dict(sorted(self.dictionaries.items()))
        )

        @arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _predict_batches(dictionaries.value, batches)

        is_rejected = (col("verdict.lang_pred") == UNDETERMINED) | (
            col("verdict.score") < min_margin
        )
        predictions = docs.table.withColumn(
            "verdict", predict_language(docs[text_col].cast("string"))
        )
        return predictions.withColumn("rejected", is_rejected)


def fit_language_model(
    docs: DataFrame,
    *,
    dictionary_characters: int = 2**17,
    max_languages: int = 256,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Build a dictionary per language from rows with a language label and at least one letter.

    Each dictionary is a bounded sample: about ``dictionary_characters`` of short, distinct passages
    taken from anywhere in roughly 1,000 distinct documents. Documents and passages are sampled by
    text hash, so row order and duplicates do not affect the model. To bound the model size, raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = select_aliased(docs, lang=lang_col, text=text_col).select(
        col("lang").cast("string"),
        col("text").cast("string"),
        xxhash64("text").alias("draw"),
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"There are more than max_languages={max_languages} languages."
        )
    joined = labelled.join(
        broadcast(create_small_table(docs.sparkSession, counts, "lang string, n long")),
        "lang",
    )
    sampled_docs = joined.filter(pmod("draw", "n") < _DOCUMENTS_PER_LANGUAGE)

    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0)
    passages = sampled_docs.select("lang", explode(chunks).alias("text")).distinct()
    passage_rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"))
    )
    n_passages = max(1, dictionary_characters // _PASSAGE_CHARACTERS)
    sampled_passages = passages.withColumn("place", passage_rank).filter(
        col("place") <= n_passages
    )
    sorted_texts = sort_array(collect_list(struct("place", "text")))["text"]
    samples = (
        sampled_passages.groupBy("lang")
        .agg(array_join(sorted_texts, " ").cast("binary"))
        .collect()
    )
    return LanguageModel(
        {
            lang: " ".join(_extract_words(bytes(sample))).encode()
            for lang, sample in samples
        }
    )
