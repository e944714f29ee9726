"""Score documents with a hidden Markov language model trained on the corpus itself.

The vocabulary is unbounded and every training word has a count per state, so no single process
holds the whole model. Documents are stored in bounded-size blocks, each with its own dictionary
encoding, and the counts are sharded by word.

In each Baum-Welch iteration, every block looks up its words' counts in the shards and computes
expected counts, which are then aggregated by shard. Blocks, shards and lookup requests are stored
in bucketed tables, so only counts are shuffled. Most blocks need the same frequent words, so the
counts for a fixed number of them are collected with the per-state totals and broadcast.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from math import ceil, inf, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chartlake.llm import hmm
from chartlake.llm.arrays import lengths_to_offsets, run_start_mask
from chartlake.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    to_list_array,
    encode_utf8,
)
from chartlake.llm.words import Vocabulary, split_words
from chartlake.sources.scratch import BucketedTable, as_table, generate_bucket_keys

# Frequent words are keyed by rank, offset past the end and unknown tokens; other words by hash.
_FIRST_WORD_KEY = 2
_KEY, _SYMBOL, _TIMES, _COUNT = (
    np.dtype(name) for name in ("<u8", "<u4", "<i8", "<f4")
)
# Posteriors are single-precision probabilities, so counts are quantized to that precision.
_COUNT_QUANTIZATION_SCALE = 2**24
_WORD_COUNT_BATCH_SIZE = 4_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COUNTS_SCHEMA = "shard long, frequent boolean, keys binary, times binary, counts binary, by_state binary"
_BLOCK_COUNTS_SCHEMA = (
    "block long, shard long, times binary, counts binary, by_state binary"
)
_RESPONSES_SCHEMA = "block long, shard long, times binary, counts binary"
_SCORES_SCHEMA = (
    "n_tokens array<long>, n_known array<long>, logs array<double>, score array<double>"
)


@dataclass(frozen=True)
class Settings:
    """Model size and training settings.

    ``frequent_words`` caps the number of words whose ranks and counts are sent to every task. The
    ranks determine the initial states. ``block_tokens`` bounds how much text a task holds at once.
    Neither limits the vocabulary size.
    """

    states: int = 16
    iterations: int = 5
    frequent_words: int = 250_000
    block_tokens: int = 5_000_000

    def __post_init__(self):
        if self.states < 2 or self.block_tokens < 1:
            raise ValueError(
                "A model needs at least two states, and a block at least one token"
            )


@dataclass(frozen=True)
class _GlobalCounts:
    """Model statistics shared by all blocks: everything except the rare-word counts.

    ``frequent`` holds the frequencies and emission counts of keys below ``first_rare``, indexed
    by key.
    """

    transitions: np.ndarray
    unknown: np.ndarray
    totals: hmm.Totals
    frequent: Broadcast
    first_rare: int


def score_documents(
    documents: DataFrame, held_out: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    A text is tokenized into its words, with A-Z lowercased, plus an end token. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability
    under the HMM) and the HMM's ``perplexity``.

    Null text is treated as empty, so it has only the end token. Rows where ``held_out`` is null are
    used for training. Duplicate rows are trained on and scored individually. With no training
    documents, all words are unknown and scores stay finite. Empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        encode_utf8("text").alias("text"),
    )
    train_texts = texts.filter(~F.col("held_out")).select("text")
    partial_counts = train_texts.mapInArrow(_count_words, "word long, count long")
    counts = as_table(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    bands = _compute_frequency_bands(counts)
    n_types = sum(band.types for band in bands)
    n_words = sum(band.words for band in bands)
    n_end_tokens = train_texts.count()
    ranks = Vocabulary(_get_most_frequent_words(counts, bands, settings.frequent_words))

    spark = documents.sparkSession
    n_shards = max(
        ceil(n_words / settings.block_tokens), spark.sparkContext.defaultParallelism
    )
    shard_ids = generate_bucket_keys(spark, n_shards)
    doc_ids_type = ArrayType(texts.schema["doc_id"].dataType)

    def build_block_schema(fields: str) -> StructType:
        return StructType.fromDDL(f"{fields}, held_out array<boolean>").add(
            "doc_id", doc_ids_type
        )

    encode = partial(
        _encode, ranks=ranks, shard_ids=shard_ids, limit=settings.block_tokens
    )
    schema = build_block_schema("symbols binary, shard array<long>, keys array<binary>")
    encoded = texts.mapInArrow(encode, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    n_buckets = max(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = BucketedTable(encoded, "block", n_buckets).rows
    with _enable_shuffle_cleanup(spark):
        requested_keys = blocks.select("block", F.inline(F.arrays_zip("shard", "keys")))
        requests = BucketedTable(
            requested_keys.repartition(n_shards, "shard"), "shard", n_shards
        ).rows
        first_rare = _FIRST_WORD_KEY + len(ranks.index)
        shards, sums = _train(
            blocks, requests, n_shards, first_rare, n_types, n_end_tokens, settings
        )

    scored = _with_counts(
        blocks, requests, shards, sums, _score, build_block_schema(_SCORES_SCHEMA)
    )
    train_tokens = n_words + n_end_tokens
    n_tokens = F.col("n_tokens")
    unigram_denominator = train_tokens + n_types + (n_end_tokens > 0) + 1
    return scored.select(F.inline(F.arrays_zip(*scored.columns))).select(
        "doc_id",
        "held_out",
        n_tokens,
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - n_tokens * log10(unigram_denominator)).alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / n_tokens).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, aggregating a few million words at a time."""

    def count_hashes(parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(parts).view(np.int64)
        hashes.sort()
        run_starts = np.flatnonzero(run_start_mask(hashes))
        counts = np.diff(run_starts, append=len(hashes))
        return pa.record_batch({"word": hashes[run_starts], "count": counts})

    buffer, n_words = [], 0
    for chunk in iter_chunks(
        text.as_py() for batch in batches for text in batch["text"]
    ):
        buffer.append(split_words(chunk).hashes)
        if (n_words := n_words + len(buffer[-1])) >= _WORD_COUNT_BATCH_SIZE:
            yield count_hashes(buffer)
            buffer, n_words = [], 0
    if buffer:
        yield count_hashes(buffer)


def _compute_frequency_bands(counts: DataFrame) -> list[Row]:
    """Return a log-scale histogram of word counts (eight bands per doubling), highest first.

    Each band has its minimum count (``least``), number of distinct words (``types``) and total
    occurrences (``words``).
    """
    bands = counts.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count").alias("least"),
        F.count("*").alias("types"),
        F.sum("count").alias("words"),
    )
    return sorted(bands.collect(), reverse=True)


def _get_most_frequent_words(
    counts: DataFrame, bands: list[Row], limit: int
) -> np.ndarray:
    """Return the word hashes of the top bands that fully fit in ``limit``, most frequent first."""
    cumulative_sizes = accumulate(band.types for band in bands)
    thresholds = [
        band.least
        for band, size in zip(bands, cumulative_sizes, strict=True)
        if size <= limit
    ]
    frequent_words = counts.filter(
        F.col("count") >= min(thresholds, default=inf)
    ).toArrow()
    ranked = frequent_words.sort_by([("count", "descending"), ("word", "ascending")])
    return ranked["word"].to_numpy().view(np.uint64)


def _encode(
    batches: Iterator[pa.RecordBatch],
    ranks: Vocabulary,
    shard_ids: list[int],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Encode whole documents into blocks, flushing each block once it reaches ``limit`` tokens."""
    sequences, labels, n_tokens = [], [], 0
    for batch in batches:
        offset = 0
        for chunk in iter_chunks(text.as_py() for text in batch["text"]):
            words = split_words(chunk)
            codes = ranks.codes(words.hashes)
            keys = np.where(
                codes < 0, words.hashes, (codes + _FIRST_WORD_KEY).astype(_KEY)
            )
            sequences.append(
                np.insert(keys, lengths_to_offsets(words.counts)[1:], hmm.END)
            )
            row_indices = np.arange(offset, offset := offset + len(chunk))
            labels.append(batch.select(["held_out", "doc_id"]).take(row_indices))
            if (n_tokens := n_tokens + len(sequences[-1])) >= limit:
                yield _build_block(sequences, pa.Table.from_batches(labels), shard_ids)
                sequences, labels, n_tokens = [], [], 0
    if sequences:
        yield _build_block(sequences, pa.Table.from_batches(labels), shard_ids)


def _build_block(
    sequences: list[np.ndarray], labels: pa.Table, shard_ids: list[int]
) -> pa.RecordBatch:
    """Build one block row, with ``keys`` per shard and texts dictionary-encoded as ``symbols``."""
    vocabulary, codes = Vocabulary.of(np.concatenate(sequences))
    keys = vocabulary.index.to_numpy()
    n_shards = len(shard_ids)
    shards = (keys % n_shards).astype(np.intp)
    # The end token's key sorts first in the first shard, so its symbol is the same in every block.
    order = np.lexsort((keys, shards))
    keys_by_shard = np.split(
        keys[order], lengths_to_offsets(np.bincount(shards, minlength=n_shards))[1:-1]
    )
    return pa.record_batch(
        {
            "symbols": [_pack(np.argsort(order).astype(_SYMBOL)[codes], _SYMBOL)],
            "shard": [shard_ids],
            "keys": [[_pack(shard_keys, _KEY) for shard_keys in keys_by_shard]],
            "held_out": to_list_array(
                labels["held_out"].combine_chunks(), [len(labels)]
            ),
            "doc_id": to_list_array(labels["doc_id"].combine_chunks(), [len(labels)]),
        }
    )


def _train(
    blocks: DataFrame,
    requests: DataFrame,
    n_shards: int,
    first_rare: int,
    n_types: int,
    n_end_tokens: int,
    settings: Settings,
) -> tuple[DataFrame, _GlobalCounts]:
    """Run Baum-Welch and return the final materialized rare-word shards and the global counts."""
    sc = blocks.sparkSession.sparkContext
    states = settings.states
    tables = []

    def aggregate_counts(block_counts: DataFrame) -> tuple[DataFrame, _GlobalCounts]:
        by_shard = requests.groupBy("shard").cogroup(block_counts.groupBy("shard"))
        aggregate_shard = partial(
            _aggregate_shard_counts, states=states, first_rare=first_rare
        )
        aggregated = by_shard.applyInArrow(
            lambda asked, parts: aggregate_shard(asked, parts), _COUNTS_SCHEMA
        )
        tables.append(BucketedTable(aggregated, "shard", n_shards))
        if len(tables) > 1:
            tables.pop(0).remove()
        shards = tables[-1].rows
        frequent_rows = shards.filter("frequent").toArrow()
        frequent_broadcast = sc.broadcast(
            _index_counts_by_key(frequent_rows, first_rare, states)
        )
        partial_sums = (
            np.frombuffer(buffer) for buffer in frequent_rows["by_state"].to_pylist()
        )
        *transitions, words, singletons = sum(
            partial_sums, np.zeros((states + 2) * states)
        ).reshape(-1, states)
        # The unknown token gets a count of one, distributed over states like the words seen once.
        unknown = singletons / max(singletons.sum(), 1)
        totals = hmm.Totals(
            words + unknown,
            n_end_tokens,
            n_types + _FIRST_WORD_KEY,
            n_types + (n_end_tokens > 0),
        )
        sums = _GlobalCounts(
            np.array(transitions), unknown, totals, frequent_broadcast, first_rare
        )
        return shards.filter(~F.col("frequent")), sums

    shards, sums = aggregate_counts(
        blocks.mapInArrow(
            partial(_compute_initial_counts, states=states), _BLOCK_COUNTS_SCHEMA
        )
    )
    for _ in range(settings.iterations):
        expected_counts = _with_counts(
            blocks,
            requests,
            shards,
            sums,
            _compute_expected_counts,
            _BLOCK_COUNTS_SCHEMA,
        )
        stale_broadcast = sums.frequent
        shards, sums = aggregate_counts(expected_counts)
        stale_broadcast.destroy()
    return shards, sums


def _index_counts_by_key(
    shards: pa.Table, n_keys: int, states: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent words' frequencies and emission counts as arrays indexed by key."""
    frequencies = np.zeros(n_keys, _TIMES)
    counts = np.zeros((n_keys, states), _COUNT)
    for row in range(len(shards)):
        keys = _unpack(shards["keys"][row], _KEY)
        frequencies[keys] = _unpack(shards["times"][row], _TIMES)
        counts[keys] = _unpack(shards["counts"][row], _COUNT).reshape(-1, states)
    return frequencies, counts


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each query so they don't accumulate over iterations."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _with_counts(
    blocks: DataFrame,
    requests: DataFrame,
    shards: DataFrame,
    sums: _GlobalCounts,
    step: Callable,
    fields: StructType | str,
) -> DataFrame:
    """Call ``step`` with each block, an HMM over its words, and their training frequencies."""
    states = len(sums.transitions)
    first_rare = sums.first_rare

    def look_up_counts(asked: pa.Table, shard: pa.Table) -> pa.Table:
        vocabulary = Vocabulary(_unpack_and_concat(shard["keys"], _KEY))
        frequencies = _unpack_and_concat(shard["times"], _TIMES)
        counts = _unpack_and_concat(shard["counts"], _COUNT).reshape(-1, states)
        keys_by_block = (_unpack(keys, _KEY) for keys in asked["keys"])
        indices_by_block = [
            vocabulary.codes(keys[keys >= first_rare]) for keys in keys_by_block
        ]
        return pa.table(
            {
                "block": asked["block"],
                "shard": asked["shard"],
                "times": [
                    _pack(frequencies[indices], _TIMES) for indices in indices_by_block
                ],
                "counts": [
                    _pack(counts.take(indices, axis=0), _COUNT)
                    for indices in indices_by_block
                ],
            }
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        keys = _unpack_and_concat(block["keys"][0].values, _KEY)
        frequencies = np.empty(len(keys), _TIMES)
        counts = np.empty((len(keys), states), _COUNT)
        is_rare = keys >= first_rare
        frequencies[~is_rare], counts[~is_rare] = (
            array[keys[~is_rare]] for array in sums.frequent.value
        )
        frequencies[is_rare] = _unpack_and_concat(responses["times"], _TIMES)
        counts[is_rare] = _unpack_and_concat(responses["counts"], _COUNT).reshape(
            -1, states
        )
        counts[frequencies == 0] = sums.unknown
        model = hmm.HiddenMarkovModel.estimate(
            hmm.Counts(sums.transitions, counts), sums.totals
        )
        del responses, counts
        return step(block, model, frequencies)

    by_shard = requests.groupBy("shard").cogroup(shards.groupBy("shard"))
    responses = by_shard.applyInArrow(look_up_counts, _RESPONSES_SCHEMA)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, fields)
    )


def _compute_initial_counts(
    batches: Iterator[pa.RecordBatch], states: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        symbols = _unpack_training_chain(block)
        keys = _unpack_and_concat(block["keys"][0].values, _KEY)
        counts = hmm.initialize_counts(symbols, len(keys), states, keys)
        yield from _split_counts_by_shard(block, symbols, counts).to_batches()


def _compute_expected_counts(
    block: pa.Table, model: hmm.HiddenMarkovModel, _: np.ndarray
) -> pa.Table:
    symbols = _unpack_training_chain(block)
    return _split_counts_by_shard(block, symbols, model.expected_counts(symbols))


def _score(
    block: pa.Table, model: hmm.HiddenMarkovModel, times: np.ndarray
) -> pa.Table:
    """Return a block's scores as list columns. ``logs`` is each text's sum of log10(count + 1)."""
    symbols, lengths = _unpack_chain(block)
    starts = lengths_to_offsets(lengths)[:-1]
    metrics = {
        "n_tokens": lengths,
        "n_known": np.add.reduceat((times > 0)[symbols], starts, dtype=np.int64),
        "logs": np.add.reduceat(np.log10(times + 1)[symbols], starts),
        "score": model.log10_likelihoods(symbols, lengths),
    }
    list_columns = {
        name: to_list_array(values, [len(lengths)]) for name, values in metrics.items()
    }
    return pa.table(
        list_columns | {name: block[name] for name in ("held_out", "doc_id")}
    )


def _split_counts_by_shard(
    block: pa.Table | pa.RecordBatch, symbols: np.ndarray, counts: hmm.Counts
) -> pa.Table:
    """Split a block's counts into one row per shard, with transition counts in the first row."""
    keys = block["keys"][0].values
    frequencies = np.bincount(symbols, minlength=len(counts.emissions))
    shard_slices = [
        slice(*bounds)
        for bounds in pairwise(
            lengths_to_offsets([len(_unpack(k, _KEY)) for k in keys])
        )
    ]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(keys)),
            "shard": block["shard"][0].values,
            "times": [
                _pack(frequencies[shard_slice], _TIMES) for shard_slice in shard_slices
            ],
            "counts": [
                _pack_counts(counts.emissions[shard_slice])
                for shard_slice in shard_slices
            ],
            "by_state": [counts.transitions.tobytes(), *[None] * (len(keys) - 1)],
        }
    )


def _aggregate_shard_counts(
    asked: pa.Table, parts: pa.Table, states: int, first_rare: int
) -> pa.Table:
    """Sum a shard's partial counts into one row for ``frequent`` words and one for rare words.

    Each row of ``parts`` holds one block's counts, aligned with that block's keys in ``asked``.
    The first output row also stores the whole shard's per-state totals in ``by_state``:
    transitions, word emissions, and emissions of words seen only once.
    """
    keys_by_block = dict(zip(asked["block"].to_pylist(), asked["keys"], strict=True))
    keys = [_unpack(keys_by_block[block], _KEY) for block in parts["block"].to_pylist()]
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    frequencies = np.zeros(len(unique_keys), _TIMES)
    counts = np.zeros((len(unique_keys), states))
    for row, indices in enumerate(
        np.split(
            inverse, lengths_to_offsets([len(block_keys) for block_keys in keys])[1:-1]
        )
    ):
        frequencies[indices] += _unpack(parts["times"][row], _TIMES)
        counts[indices] += _unpack(parts["counts"][row], _COUNT).reshape(-1, states)
    transitions = (
        np.frombuffer(buffer) for buffer in parts["by_state"].drop_null().to_pylist()
    )
    is_word = unique_keys != hmm.END
    emission_totals = [
        counts[mask].sum(axis=0) for mask in (is_word, is_word & (frequencies == 1))
    ]
    by_state = np.concatenate([sum(transitions, np.zeros(states**2)), *emission_totals])
    split_at = [np.count_nonzero(unique_keys < first_rare)]
    return pa.table(
        {
            "shard": pa.repeat(parts["shard"][0], 2),
            "frequent": [True, False],
            "keys": [_pack(values, _KEY) for values in np.split(unique_keys, split_at)],
            "times": [
                _pack(values, _TIMES) for values in np.split(frequencies, split_at)
            ],
            "counts": [_pack(values, _COUNT) for values in np.split(counts, split_at)],
            "by_state": [by_state.tobytes(), None],
        }
    )


def _unpack_chain(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated symbol sequence and the length of each document."""
    symbols = _unpack(block["symbols"][0], _SYMBOL)
    return symbols, np.diff(np.flatnonzero(symbols == hmm.END), prepend=-1)


def _unpack_training_chain(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    symbols, lengths = _unpack_chain(block)
    return symbols[
        np.repeat(~block["held_out"][0].values.to_numpy(zero_copy_only=False), lengths)
    ]


def _pack_counts(counts: np.ndarray) -> bytes:
    return _pack(
        np.rint(counts * _COUNT_QUANTIZATION_SCALE) / _COUNT_QUANTIZATION_SCALE, _COUNT
    )


def _pack(values: np.ndarray, kind: np.dtype) -> bytes:
    """Serialize an array as its uncompressed byte size followed by zstd-compressed data.

    Values are split into byte planes (all first bytes together, and so on) to improve compression.
    """
    planes = (
        values.astype(kind, copy=False)
        .ravel()
        .view(np.uint8)
        .reshape(-1, kind.itemsize)
        .T
    )
    packed = pa.compress(np.concatenate(planes), "zstd", asbytes=True)
    return planes.size.to_bytes(8, "little") + packed


def _unpack(value: pa.BinaryScalar, kind: np.dtype) -> np.ndarray:
    packed = memoryview(value.as_py())
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1)
    return np.stack(planes, axis=1).ravel().view(kind)


def _unpack_and_concat(
    values: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> np.ndarray:
    return np.concatenate([_unpack(value, kind) for value in values])
