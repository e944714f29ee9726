"""Detect and remove benchmark contamination using an FM-index per training shard.

Each task splits its documents into megabyte-scale shards and indexes each shard's words. It
searches for all benchmark windows in one batch, locates their occurrences and merges the matched
words into spans. Documents are never shuffled, so even a passage that occurs in a third of them
causes no shuffle skew.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chartlake.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from chartlake.llm.batches import map_texts, encode_utf8
from chartlake.llm.fm_index import FMIndex
from chartlake.llm.frames import unique_column_name
from chartlake.llm.words import (
    NOT_ALPHANUMERIC,
    Vocabulary,
    Words,
    split_words,
    text_offsets,
)
from chartlake.sources.scratch import as_table

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024

_SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)
_FINDINGS_SCHEMA = f"n_words long, items array<string>, spans {_SPANS_TYPE}"
# Reserved index symbols: 0 terminates the shard and 1 terminates a document. Words start at 2.
_BOUNDARY, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index from distinct benchmark windows (slices of ``words``) to item IDs."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    item_ids: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (columns ``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is an n-gram of ``window`` words from an item, or the whole item if it is shorter. Adds
    ``n_words``; ``n_hit``, the number of words covered by matches; ``items``, the sorted string
    IDs of matched items; ``spans``, the runs of matched words; ``contaminated``; and
    ``clean_text``, the text with the spans removed. Input columns with these names are replaced.

    The benchmark is sent to tasks in blocks of about ``block_bytes``, with one pass per block.
    Null text has no words and stays null. Items with a null ID still match but are omitted from
    ``items``. Duplicate rows get the same result, and an empty benchmark matches nothing.
    """
    temp_col = unique_column_name(documents, "found")
    findings, df = F.col(temp_col), documents
    for block_id, block_df in enumerate(_blocks(benchmark, block_bytes)):
        search = partial(
            _search_shard, windows=_build_window_index(block_df.collect(), window)
        )
        block_findings = map_texts("text", search, _FINDINGS_SCHEMA, shard_bytes)
        if block_id:
            combined_df = as_table(df).withColumn(
                temp_col, F.array(findings, block_findings)
            )
            df = combined_df.withColumn(temp_col, _merge_findings(findings))
        else:
            df = df.withColumn(temp_col, block_findings)
    spans = findings["spans"]
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s.end_word - s.first_word
    )
    return df.withColumns(
        {
            "n_words": findings["n_words"],
            "n_hit": n_hit,
            "items": findings["items"],
            "spans": spans,
            "contaminated": F.size(spans) > 0,
            "clean_text": _remove_spans(F.col("text"), spans),
        }
    ).drop(temp_col)


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    n_blocks = max(
        ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes), 1
    )
    hash_bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items_df.filter(hash_bucket == block_id) for block_id in range(n_blocks)]


def _build_window_index(items: list[Row], window: int) -> _WindowIndex:
    words = split_words([item.text for item in items], separators=NOT_ALPHANUMERIC)
    starts, hashes, lengths = [], [], []
    for width in range(1, window + 1):
        ngram_starts, ngram_hashes = words.windows(width)
        is_window = (
            np.minimum(words.counts[words.owners[ngram_starts]], window) == width
        )
        starts.append(ngram_starts[is_window])
        hashes.append(ngram_hashes[is_window])
        lengths.append(np.full(is_window.sum(), width))
    order = np.argsort(np.concatenate(hashes))
    starts, hashes, lengths = (
        np.concatenate(parts)[order] for parts in (starts, hashes, lengths)
    )
    distinct = np.flatnonzero(run_start_mask(hashes))
    item_ids = np.array([item.item_id for item in items], dtype=object)[
        words.owners[starts]
    ]
    item_offsets = np.append(distinct, len(starts))
    return _WindowIndex(
        words.hashes, starts[distinct], lengths[distinct], item_offsets, item_ids
    )


def _search_shard(texts: list[bytes], windows: _WindowIndex) -> dict:
    words = split_words(texts, separators=NOT_ALPHANUMERIC)
    window_ids, starts = _find_occurrences(words, windows)
    return {
        "n_words": words.counts,
        "items": _group_items_by_text(
            len(texts), words.owners[starts], window_ids, windows
        ),
        "spans": _merge_spans_by_text(
            texts, words, starts, starts + windows.lengths[window_ids]
        ),
    }


def _find_occurrences(
    words: Words, windows: _WindowIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window ID and start word index of each match in the shard, sorted by position."""
    vocabulary, codes = Vocabulary.of(words.hashes)
    word_positions = np.arange(len(codes)) + words.owners
    shard = np.full(len(codes) + len(words.counts), _BOUNDARY, dtype=np.int32)
    shard[word_positions] = codes + _FIRST_WORD
    index = FMIndex(shard)

    query_codes = vocabulary.codes(windows.words)
    oov_cumsum = lengths_to_offsets(query_codes < 0)
    candidates = np.flatnonzero(
        oov_cumsum[windows.starts] == oov_cumsum[windows.starts + windows.lengths]
    )
    rows, counts = index.search(
        query_codes + _FIRST_WORD,
        windows.starts[candidates],
        windows.lengths[candidates],
    )
    positions = index.locate(concat_ranges(rows, counts))
    order = np.argsort(positions)
    return np.repeat(candidates, counts)[order], np.searchsorted(
        word_positions, positions[order]
    )


def _group_items_by_text(
    n_texts: int, text_ids: np.ndarray, window_ids: np.ndarray, windows: _WindowIndex
) -> list[list[str]]:
    items = [[] for _ in range(n_texts)]
    offsets = np.flatnonzero(run_start_mask(text_ids))
    for text_id, matches in zip(
        text_ids[offsets], np.split(window_ids, offsets)[1:], strict=True
    ):
        matches = np.unique(matches)
        starts = windows.item_offsets[matches]
        ids = windows.item_ids[
            concat_ranges(starts, windows.item_offsets[matches + 1] - starts)
        ]
        items[text_id] = sorted(set(ids) - {None})
    return items


def _merge_spans_by_text(
    texts: list[bytes], words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[list[tuple]]:
    """Merge overlapping or adjacent matches into spans, with offsets relative to each text."""
    text_ids = words.owners[starts]
    max_ends = np.maximum.accumulate(ends)
    is_start = run_start_mask(text_ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    text_ids = text_ids[is_start]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]
    word_base = lengths_to_offsets(words.counts)[text_ids]
    byte_base = text_offsets(texts)[text_ids]
    word_spans = np.stack([starts, ends]) - word_base
    byte_spans = np.stack([words.starts[starts], words.ends[ends - 1]]) - byte_base
    spans = [[] for _ in texts]
    for text_id, span in zip(
        text_ids, np.vstack([word_spans, byte_spans]).T.tolist(), strict=True
    ):
        spans[text_id].append(tuple(span))
    return spans


def _merge_findings(findings: Column) -> Column:
    """Merge a document's findings from multiple benchmark blocks into a single result."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        ).withField("end_byte", F.greatest(last.end_byte, span.end_byte))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    spans = F.aggregate(
        F.sort_array(F.flatten(findings["spans"])),
        F.array().cast(_SPANS_TYPE),
        merge_span,
    )
    items = F.sort_array(F.array_distinct(F.flatten(findings["items"])))
    return findings[0].withField("items", items).withField("spans", spans)


def _remove_spans(text: Column, spans: Column) -> Column:
    data = text.cast("binary")
    starts = F.array_prepend(spans.end_byte, F.lit(0).cast("long"))
    ends = F.array_append(spans.first_byte, F.length(data).cast("long"))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.when(
        F.size(spans) > 0, F.array_join(gaps.cast("array<string>"), "")
    ).otherwise(text)
