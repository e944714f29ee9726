"""Expressions for string cleaning, region extraction and list formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, since partition paths cannot distinguish the two."""
    return F.nullif(text, F.lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only); null if the result is empty."""
    return empty_to_null(F.trim(text))


def region_folder(path: Column | str) -> Column:
    """Extract the first raw ``region=`` partition value from a path; null if missing or empty."""
    return empty_to_null(F.regexp_extract(path, "(?:^|/)region=([^/]*)/", 1))


def extract_region_from_path(path: Column | str) -> Column:
    """Extract the region from a file path, uppercased to match Silver."""
    return F.upper(region_folder(path))


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def format_quoted_list(labels: Column) -> Column:
    """Format a non-empty array of labels as ``['a', 'b']``."""
    return F.concat(F.lit("['"), F.array_join(labels, "', '"), F.lit("']"))
