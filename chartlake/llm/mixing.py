"""Mix sources according to target weights, in fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
of its slots each source fills. A source's successive slots are mapped through a pseudorandom
permutation of its blocks, reseeded for each epoch, and the blocks are joined on their index.

Only built-in Spark functions are used. Planning needs only token counts, so texts are shuffled
once, when the mix is read. No step collects a whole source, or the list of sources, in one place.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.frames import (
    join_lookup,
    materialize_lookup,
    estimate_relative_offset,
    unique_column_name,
    with_offsets,
)
from chartlake.llm.words import WORD_PATTERN
from chartlake.operators.joins import join_on
from chartlake.sources.scratch import as_table

_SHUFFLE_PASSES = 48
_TICKETS_PER_CELL = 4096
_STRETCHES_PER_TASK = 16
_DOCUMENT_KEY = ["doc_id", "fingerprint"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix's size and output layout.

    ``volume`` is the mix size as a multiple of the total token count. ``max_epochs`` limits how
    many times a token may be used.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    block_tokens: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A plan that assigns document token ranges to output blocks.

    ``sizes`` is the output of ``compute_document_sizes``. ``sources`` has one row per ``source``
    with its ``source_size`` and ``target``. ``pieces`` has one row per document per output block:
    ``shard``, ``slot``, ``position`` in the block, ``source``, ``epoch``, the document's
    ``doc_id``, ``size`` and ``fingerprint``, and the token range (``first_token``, ``n_tokens``).
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self, blocks: DataFrame | None = None) -> DataFrame:
        """Return each document with its source's size and target and its used tokens (``taken``).

        Tokens are counted from ``blocks`` if given, otherwise from the plan.
        """
        pieces = self.pieces if blocks is None else blocks.select(F.inline("pieces"))
        used_tokens = pieces.groupBy("row").agg(F.sum("n_tokens").alias("taken"))
        with_targets = join_lookup(
            self.sizes, self.sources, ["source"], "row", join=join_on
        )
        with_usage = with_targets.join(used_tokens, "row", "left").fillna({"taken": 0})
        return with_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Build the output blocks, each with its ``shard``, ``slot``, ``source`` and ``tokens``.

        ``pieces`` lists, in order, each document's ``row`` and the ``n_tokens`` it contributes.
        A block used in several epochs is sliced and packed once, then copied to each of its slots.

        Texts are shuffled once, by ``stretch`` (a contiguous range of a source's documents). A
        block is packed in the range where it starts, and any texts it needs from later ranges are
        replicated there.
        """
        # Partitioning by range is more skewed than by document. Double the partition count so the
        # largest partition stays as small.
        n_partitions = 2 * int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        with_range_id = self._stretches(n_partitions * _STRETCHES_PER_TASK)
        locations = as_table(_locate_pieces(with_range_id(self.pieces)))
        doc_id = F.col("doc_id").cast(self.sizes.schema["doc_id"].dataType)
        texts = documents.select(
            doc_id, "source", _fingerprint().alias("fingerprint"), "text"
        )
        location = F.struct("slots", "position", "row", "first_token", "n_tokens")
        # Union and group to reuse the partitioning; a join would reshuffle the texts by document.
        texts_with_locations = (
            _replicate_boundary_texts(with_range_id(texts), locations)
            .unionByName(locations.drop("away"), allowMissingColumns=True)
            .repartition(n_partitions, "stretch", "source")
            .groupBy(*_DOCUMENT_KEY, "stretch", "source")
            .agg(
                F.first("text", ignorenulls=True).alias("text"),
                F.collect_list(F.when(F.col("row").isNotNull(), location)).alias(
                    "places"
                ),
            )
            .filter(F.col("text").isNotNull() & (F.size("places") > 0))
        )
        # Aggregate slices as strings, which are much smaller than arrays of words.
        slice_text = F.array_join(
            F.slice("tokens", F.col("first_token") + 1, F.col("n_tokens")), " "
        )
        tokenized_parts = F.transform(
            "parts", lambda part: part.withField("words", _tokenize(part["words"]))
        )
        pieces = F.transform(
            "parts",
            lambda part: F.struct(
                part["row"].alias("row"), F.size(part.words).alias("n_tokens")
            ),
        )
        return (
            texts_with_locations.select(
                "stretch", "source", "places", _tokenize("text").alias("tokens")
            )
            .select("stretch", "source", F.inline("places"), "tokens")
            .select(
                "stretch",
                "source",
                "slots",
                "position",
                "row",
                slice_text.alias("words"),
            )
            .groupBy("stretch", "source", "slots")
            .agg(_collect_sorted(F.struct("position", "row", "words")).alias("parts"))
            .withColumn("parts", tokenized_parts)
            .withColumns({"tokens": F.flatten("parts.words"), "pieces": pieces})
            .select(F.inline("slots"), "source", "tokens", "pieces")
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the mix as unmodified documents, one copy per use of a document's middle token."""
        midpoint = _integer_divide(F.col("size"), 2)
        start = F.col("first_token")
        midpoint_pieces = self.pieces.filter(
            (start <= midpoint) & (midpoint < start + F.col("n_tokens"))
        )
        counts_per_row = self.sizes.join(
            midpoint_pieces.groupBy("row").count(), "row", "left"
        ).fillna({"count": 0})
        id_col, fingerprint_col, copies_col = (
            unique_column_name(documents, n) for n in ("id", "hash", "copies")
        )
        # Duplicate rows are indistinguishable here, so each gets their average sample count.
        counts = counts_per_row.groupBy("doc_id", "fingerprint").agg(
            F.round(F.avg("count")).cast("int")
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
            _fingerprint() == F.col(fingerprint_col)
        )
        return (
            documents.join(
                materialize_lookup(counts.toDF(id_col, fingerprint_col, copies_col)),
                join_condition,
            )
            .withColumn(copies_col, F.explode(F.array_repeat(F.lit(0), copies_col)))
            .drop(id_col, fingerprint_col, copies_col)
        )

    def _stretches(self, n_ranges: int) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds ``stretch``, the id of a document's range in its source.

        The ``n_ranges`` contiguous ranges are allocated by source size, so a small source gets one.
        """
        n_rows, n_tokens = self.sizes.agg(F.count("*"), F.sum("size")).first()
        range_count = F.col("source_size") / ((n_tokens or 1) / n_ranges)
        join_key = F.xxhash64("source").alias("key")
        # Safe to broadcast: two numbers per row and under ``n_ranges`` rows for any source count.
        large_sources = (
            self.sources.filter(range_count > 1)
            .groupBy(join_key)
            .agg(F.max(range_count).alias("stretches"))
        )
        range_lookup = F.broadcast(as_table(large_sources))
        range_id = F.floor(
            estimate_relative_offset(_DOCUMENT_KEY, n_rows)
            * F.coalesce("stretches", F.lit(1))
        )

        def with_range_id(df: DataFrame) -> DataFrame:
            joined = df.select("*", join_key).join(range_lookup, "key", "left")
            return joined.select(*df.columns, range_id.alias("stretch"))

        return with_range_id


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` (word count, 0 for null)."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    return as_table(
        documents.select(
            "doc_id",
            "source",
            size.alias("size"),
            _fingerprint().alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from document ``sizes`` and ``weights`` (columns ``source`` and ``weight``).

    Tokens are allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed. Every source contributes exactly its target,
    rounded down, and repeats no token until all have been used, so the last block of each epoch
    may be short. Shards hold at most ``blocks_per_shard`` blocks, and those near the end may hold
    fewer. The mix is deterministic for the same rows and seed, regardless of partitioning.

    A null source is treated like any other. Sources without a positive weight and documents
    without tokens contribute nothing. Duplicate rows count as separate documents. Empty input
    produces an empty mix.
    """
    sources = as_table(_compute_source_targets(sizes, weights, config))
    # Materialize the schedule, or Spark underestimates its size from the unexploded counts.
    schedule = as_table(_build_schedule(sources, config))
    return MixPlan(
        sizes, sources, _join_blocks(schedule, _pack_documents(sizes, config), config)
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_PASSES))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target token count.

    Uses water-filling: the tokens per unit of weight increase until the mix is full.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = as_table(join_on(source_sizes, source_weights, ["source"], "left"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(config.max_epochs)
    tokens_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap < weight * tokens_per_weight
        remaining = F.sum("source_size") * config.volume - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        stats = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
        )
        next_n_capped, next_tokens_per_weight = stats.first()
        if next_n_capped == n_capped or next_tokens_per_weight is None:
            break
        tokens_per_weight = max(tokens_per_weight, next_tokens_per_weight)
        n_capped = next_n_capped
    return sources.select(
        "source",
        "source_size",
        F.least(weight * tokens_per_weight, cap).alias("target"),
    )


def _pack_documents(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and ``block`` it overlaps, with its ``offset`` in the source."""
    non_empty = sizes.filter(F.col("size") > 0)
    document_offsets = with_offsets(
        non_empty, ["source"], _DOCUMENT_KEY, "size", sizes.count()
    )
    first_block = _integer_divide(F.col("offset"), config.block_tokens)
    last_block = _integer_divide(
        F.col("offset") + F.col("size") - 1, config.block_tokens
    )
    return document_offsets.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )


def _build_schedule(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``source``, ``epoch``, ``block`` and ``length`` to every ``shard`` and ``slot``."""
    size = F.col("source_size")
    target = F.floor("target")
    block_size = config.block_tokens
    blocks_per_epoch = _integer_divide(size + block_size - 1, block_size)
    full_blocks = _integer_divide(size, block_size)
    quota = _integer_divide(target, size) * blocks_per_epoch + _integer_divide(
        target % size + block_size - 1, block_size
    )
    quotas = sources.filter(target > 0).withColumn("quota", quota)

    # An explicit partition count stops Spark from coalescing these few rows before the explode.
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draw_ranges = _compute_source_draws(quotas, config).repartition(
        n_partitions, "shard"
    )
    draws = draw_ranges.withColumn(
        "draw", F.explode(F.sequence("first_draw", F.col("end_draw") - 1))
    )
    epoch = _integer_divide(F.col("draw"), blocks_per_epoch)
    index_in_epoch = F.col("draw") % blocks_per_epoch
    sort_key = F.xxhash64(F.lit(config.seed), "source", "draw")
    slots = draws.select(
        "shard",
        (F.row_number().over(Window.partitionBy("shard").orderBy(sort_key)) - 1).alias(
            "slot"
        ),
        "source",
        size,
        epoch.alias("epoch"),
        index_in_epoch.alias("turn"),
        F.least(
            F.lit(block_size), target - epoch * size - index_in_epoch * block_size
        ).alias("length"),
        F.xxhash64(F.lit(config.seed), "source", epoch).alias("key"),
    )
    # Permute only full blocks; a source's single partial block stays last in the epoch.
    permuted_index = permute(F.col("turn"), full_blocks, F.col("key"))
    block = F.when(F.col("turn") < full_blocks, permuted_index).otherwise(F.col("turn"))
    return slots.select(
        "shard", "slot", "source", "epoch", "length", block.alias("block")
    )


def _compute_source_draws(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return the draw range ``[first_draw, end_draw)`` for each shard and source.

    Every slot samples a uniform random integer (``ticket``), and each source covers an interval as
    wide as its block quota, so a shard's counts are multinomial. To keep the totals exact, each
    source is capped at its quota and any shortfall is allocated to the final shards.
    """
    n_sources, n_slots = quotas.agg(
        F.count("*"), F.coalesce(F.sum("quota"), F.lit(0))
    ).first()
    n_sampled_shards = max(n_slots - 1, 0) // config.blocks_per_shard
    ticket = F.col("ticket")
    offset = F.col("offset")
    quota = F.col("quota")
    bins = F.sequence(
        *(
            _integer_divide(bound, _TICKETS_PER_CELL)
            for bound in (offset, offset + quota - 1)
        )
    )
    source_intervals = with_offsets(quotas, [], ["source"], "quota", n_sources).select(
        "source", offset, quota, F.explode(bins).alias("cell")
    )
    samples = quotas.sparkSession.range(
        n_sampled_shards * config.blocks_per_shard
    ).select(
        _integer_divide(F.col("id"), config.blocks_per_shard)
        .cast("int")
        .alias("shard"),
        F.pmod(F.xxhash64(F.lit(config.seed), "id"), F.lit(max(n_slots, 1))).alias(
            "ticket"
        ),
    )
    sampled_counts = as_table(
        samples.withColumn("cell", _integer_divide(ticket, _TICKETS_PER_CELL))
        .join(materialize_lookup(source_intervals), "cell")
        .filter((offset <= ticket) & (ticket < offset + quota))
        .groupBy("shard", "source")
        .count()
    )
    counts = sampled_counts.union(
        _allocate_remaining_blocks(quotas, sampled_counts, n_sampled_shards, config)
    )
    running_total = F.sum("count").over(Window.partitionBy("source").orderBy("shard"))
    return (
        join_on(
            counts.withColumn("reached", running_total), quotas, ["source"], "inner"
        )
        .withColumn("first_draw", F.col("reached") - F.col("count"))
        .withColumn("end_draw", F.least("reached", quota))
        .filter(F.col("first_draw") < F.col("end_draw"))
    )


def _allocate_remaining_blocks(
    quotas: DataFrame, sampled_counts: DataFrame, first_shard: int, config: MixConfig
) -> DataFrame:
    """Distribute unmet block quotas round-robin over enough shards, starting at ``first_shard``.

    The shortfall grows with the square root of the mix size, so a large mix needs many shards.
    """
    negated_counts = sampled_counts.select("source", -F.col("count"))
    by_source = quotas.select("source", "quota").union(negated_counts).groupBy("source")
    shortfalls = by_source.agg(F.sum("quota").alias("owed")).filter(F.col("owed") > 0)
    n_sources, total_shortfall = shortfalls.agg(
        F.count("*"), F.coalesce(F.sum("owed"), F.lit(1))
    ).first()
    n_shards = ceil(total_shortfall / config.blocks_per_shard)
    offset = F.col("offset")
    shortfall = F.col("owed")
    index = F.col("turn")
    indices = F.explode(
        F.sequence(offset, offset + F.least(shortfall, F.lit(n_shards)) - 1)
    )
    allocations = with_offsets(
        shortfalls, [], ["source"], "owed", n_sources
    ).withColumn("turn", indices)
    count = _integer_divide(offset + shortfall - index + n_shards - 1, n_shards)
    return allocations.select(
        (first_shard + index % n_shards).cast("int"), "source", count
    )


def _join_blocks(
    schedule: DataFrame, packed: DataFrame, config: MixConfig
) -> DataFrame:
    block_start = F.col("block") * config.block_tokens
    offset = F.col("offset")
    start = F.greatest(block_start, offset)
    end = F.least(block_start + F.col("length"), offset + F.col("size"))
    return (
        join_on(schedule, packed, ["source", "block"], "inner")
        .filter(start < end)
        .withColumn("position", start - block_start)
        .withColumn("first_token", start - offset)
        .withColumn("n_tokens", end - start)
        .drop("length", "offset")
    )


def _locate_pieces(pieces: DataFrame) -> DataFrame:
    """Return each distinct block's pieces, with its ``slots`` and starting range (``stretch``).

    ``away`` flags pieces whose document belongs to a later range.
    """
    document_range = F.col("stretch").alias("own")
    piece = F.struct(
        "position", "row", "first_token", "n_tokens", *_DOCUMENT_KEY, document_range
    )
    return (
        pieces.repartition("block", "source")
        .groupBy("block", "source", "shard", "slot")
        .agg(_collect_sorted(piece).alias("cuts"))
        .groupBy("block", "source", "cuts")
        .agg(_collect_sorted(F.struct("shard", "slot")).alias("slots"))
        .withColumn("stretch", F.array_min("cuts.own"))
        .select("source", "slots", "stretch", F.inline("cuts"))
        .withColumn("away", F.col("own") > F.col("stretch"))
        .drop("own")
    )


def _replicate_boundary_texts(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return all texts, adding a copy in any earlier ``stretch`` where their first block starts."""
    join_key = F.xxhash64(*_DOCUMENT_KEY).alias("key")
    # This holds at most one block's documents per range boundary, regardless of source size.
    boundary_documents = (
        locations.filter("away")
        .groupBy(join_key)
        .agg(F.collect_set("stretch").alias("earlier"))
    )
    range_ids = F.coalesce(
        F.array_append("earlier", F.col("stretch")), F.array("stretch")
    )
    joined = texts.select("*", join_key).join(
        materialize_lookup(boundary_documents), "key", "left"
    )
    return joined.withColumn("stretch", F.explode(range_ids)).select(*texts.columns)


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _collect_sorted(column: Column) -> Column:
    return F.sort_array(F.collect_list(column))


def _fingerprint() -> Column:
    """Hash the source and text to distinguish documents that share an id."""
    return F.xxhash64("source", F.isnull("source"), "text")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
