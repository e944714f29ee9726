"""Cutting records into shards of near-equal bytes, by sampled splitters.

Records are ordered by the hashes of their group and their id. A size-weighted sample gives
quantile boundaries that cut this order into many more ranges than there are shards. The ranges
are weighed exactly. Overfull ones, and those in which a shard should end, are sampled and cut
again, and consecutive ranges form a shard. The sample thus decides only how fine the cuts are.

Only built-in functions touch the records. The samples and range totals that are collected are
bounded by the number of ranges.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from chartlake.llm.frames import unique_column_name
from chartlake.sources.scratch import as_table

RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 1_000_000
# A range is overfull beyond this many times its share of the bytes and rows.
MAX_LOAD_FACTOR = 3
_SAMPLES_PER_RANGE = 12
_BOUNDARY_RANGE_SPLITS = 32

_KEY_TYPE = "struct<major: bigint, minor: bigint>"
_MIN_LONG = -(2**63)

Key = tuple[int, int]


def assign_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    identity: Column,
    group: Column | None = None,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Every record with its ``shard``, from 0, and its ``slot``, gapless from 0 in the shard.

    A shard's bytes differ from the mean by at most one range: ``2 * OVERFULL / ranges_per_shard``
    of the mean, or one record if that is larger, and usually by a thousandth. Records of one
    ``group`` get consecutive slots, and are parted only if they overfill a range by themselves.

    A null or negative ``size`` counts as 0, and null is a group and an identity like any other.
    Records that repeat both stay together, each in a slot of its own. No records give no rows.
    Input columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # Halving the hash leaves room for a splitter just behind any group.
    major = F.shiftright(F.xxhash64(identity if group is None else group), 1)
    key = F.struct(major.alias("major"), F.xxhash64(identity).alias("minor"))
    weight = F.greatest(size.cast("long"), F.lit(0))
    keys = as_table(records.select(key.alias("key"), weight.alias("size")))
    ranges = _compute_balanced_ranges(keys, shards, ranges_per_shard)
    places = _array_literal(
        list(_assign_ranges_to_shards(ranges, shards)), "array<bigint>"
    )

    key_name = unique_column_name(records, "key")
    range_name = unique_column_name(records, "range")
    ranged = records.withColumn(key_name, key).withColumn(
        range_name,
        _find_range_index(F.col(key_name), [tuple(each.low) for each in ranges]),
    )
    place = F.get(places, F.col(range_name))
    position = F.row_number().over(Window.partitionBy(range_name).orderBy(key_name)) - 1
    placed = ranged.withColumns(
        {"shard": place[0].cast("int"), "slot": place[1] + position}
    )
    return placed.drop(key_name, range_name)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to a new ``path/shard=N``, whose files, by name, hold its slots in order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    keys: DataFrame, shards: int, ranges_per_shard: int
) -> list[Row]:
    """Ranges in key order, each either not overfull or holding a single key."""
    splitters = {(_MIN_LONG, _MIN_LONG)}
    ranges = _collect_range_stats(keys, sorted(splitters))
    if not ranges:
        return []
    total = ranges[0]
    wanted = max(shards * ranges_per_shard, ceil(total.rows / ROWS_PER_RANGE))
    # Rows weigh as much in all as bytes, or a crowd of tiny records could fill one task.
    per_byte = wanted / 2 / max(total.bytes, 1)
    per_row = wanted / 2 / total.rows
    loaded = keys.withColumn("load", F.col("size") * per_byte + per_row)
    for attempt in count():
        loads = [each.bytes * per_byte + each.rows * per_row for each in ranges]
        parts = (
            dict.fromkeys(
                _find_shard_boundary_ranges(ranges, shards), _BOUNDARY_RANGE_SPLITS
            )
            if attempt == 1
            else {}
        )
        for index, each in enumerate(ranges):
            if loads[index] > MAX_LOAD_FACTOR and each.low < each.high:
                parts[index] = ceil(loads[index]) + parts.get(index, 0)
        if not parts:
            return ranges
        rates = [
            _SAMPLES_PER_RANGE * parts.get(i, 0) / load for i, load in enumerate(loads)
        ]
        for index, drawn in groupby(
            _sample_keys(loaded, ranges, rates, attempt), lambda row: row.range
        ):
            splitters.update(
                _choose_splitters(ranges[index], list(drawn), parts[index])
            )
        ranges = _collect_range_stats(keys, sorted(splitters))


def _find_shard_boundary_ranges(ranges: Sequence[Row], shards: int) -> set[int]:
    """The ranges of several groups inside which a shard would ideally end."""
    reached = list(accumulate(each.bytes for each in ranges))
    ends = (
        bisect_left(reached, reached[-1] * shard / shards) for shard in range(1, shards)
    )
    return {
        index for index in ends if ranges[index].low.major < ranges[index].high.major
    }


def _collect_range_stats(keys: DataFrame, splitters: Sequence[Key]) -> list[Row]:
    """The lowest and highest key, rows and bytes of every range that has records, in order."""
    totals = keys.groupBy(
        _find_range_index(F.col("key"), splitters).alias("range")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
    )
    return sorted(totals.collect())


def _sample_keys(
    loaded: DataFrame, ranges: Sequence[Row], rates: list[float], seed: int
) -> list[Row]:
    """Keys in order, each drawn with a chance of its load times the rate of its range.

    A drawn key's ``weight`` is the number of draws that it stands for.
    """
    draws = F.col("load") * F.get(_array_literal(rates, "double"), F.col("range"))
    uniform = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(2**53)) / 2**53
    sample = (
        loaded.filter(uniform < F.col("load") * max(rates))
        .withColumn(
            "range",
            _find_range_index(F.col("key"), [tuple(each.low) for each in ranges]),
        )
        .filter(uniform < draws)
        .groupBy("range", "key")
        .agg(F.sum(F.greatest(draws, F.lit(1.0))).alias("weight"))
    )
    # With its highest key among the candidates, a range is cut even if nothing was drawn from it.
    highest = [
        Row(range=i, key=ranges[i].high, weight=1.0)
        for i, rate in enumerate(rates)
        if rate
    ]
    return sorted(sample.collect() + highest)


def _choose_splitters(
    overfull: Row, sample: Sequence[Row], parts: int
) -> Iterator[Key]:
    """Quantile boundaries that cut a range into about ``parts``, between groups if they can."""
    one_group = overfull.low.major == overfull.high.major
    step = sum(row.weight for row in sample) / parts
    passed = 0.0
    previous = None
    for row in sample:
        quantiles = int((passed + row.weight) / step) - int(passed / step)
        passed += row.weight
        if not quantiles:
            continue
        major, minor = row.key
        splitter = (major, minor) if one_group else (major, _MIN_LONG)
        yield splitter
        # What spans several quantiles gets a range to itself.
        if quantiles > 1 or splitter == previous:
            yield (major, minor + 1) if one_group else (major + 1, _MIN_LONG)
        previous = splitter


def _assign_ranges_to_shards(
    ranges: Sequence[Row], shards: int
) -> Iterator[tuple[int, int]]:
    """Each range's shard, the one in which its middle byte falls, and its first slot there."""
    sizes = [each.bytes for each in ranges]
    if not any(sizes):
        sizes = [each.rows for each in ranges]
    total = sum(sizes)
    before = 0
    filled = [0] * shards
    for each, size in zip(ranges, sizes, strict=True):
        shard = min((2 * before + size) * shards // (2 * total), shards - 1)
        yield shard, filled[shard]
        filled[shard] += each.rows
        before += size


def _find_range_index(key: Column, splitters: Sequence[Key]) -> Column:
    """The index of the last splitter that is not above the key, by binary search."""
    table = _array_literal(
        [{"major": major, "minor": minor} for major, minor in splitters], _KEY_TYPE
    )
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(table, index + step) <= key, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: list, element_type: str) -> Column:
    """An array as one constant of the plan, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
