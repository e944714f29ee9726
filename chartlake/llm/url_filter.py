"""Allow or block URLs by host and path rules, using a join on hash prefixes.

Each URL is expanded into the candidate ``host suffix + path prefix`` expressions that a rule could
match. Each is hashed, joined to the rules on the hash prefix, and verified against the full digest.
The cost per URL depends on the number of distinct rule lengths, not on the number of rules.
If the rule table is too large to broadcast, skewed join keys such as the one for ``com/`` are
salted. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.frames import join_lookup
from chartlake.sources.scratch import as_table

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Any port or user name is included. The result is empty if the URL is null or has no ``://``.
    """
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. It is empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each row's ``page_id`` with its URL's ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule wins, with ties going to the longer host and
    then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rules without a host or a verdict are ignored, and rules without a path match every path.
    Duplicate pages are preserved, null ids are classified normally, and other columns are not read.
    """
    rule_table = as_table(_build_rule_table(rules, prefix_bytes))
    rule_lengths = rule_table.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    url = F.col("url")
    keys = ["page_id", "host", "path"]
    urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    probes = (
        urls.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .withColumn("probe", F.explode_outer(_expression_digests(*rule_lengths)))
        .withColumn("prefix", _digest_prefix(F.col("probe"), prefix_bytes))
    )
    rule = F.col("rule")
    precedence = F.struct(
        F.length(rule), -F.col("path_length"), F.col("verdict") == BLOCK
    )
    matched_rule = F.when(
        F.col("probe") == F.col("digest"), F.struct(precedence, rule, "verdict")
    )
    return (
        join_lookup(probes, rule_table, ["prefix"], F.struct(*keys), how="left")
        .groupBy(*keys, "copies")
        .agg(F.max(matched_rule).alias("best"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            *keys,
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict")
        )
    )


def _build_rule_table(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter((host != "") & F.col("verdict").isNotNull())
    return valid_rules.select(
        _digest_prefix(_digest(host, path), prefix_bytes).alias("prefix"),
        _digest(host, path).alias("digest"),
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Hash every combination of a URL's host suffixes and path prefixes of the given lengths."""
    host, path = F.col("host"), F.col("path")
    counts, lengths = (
        F.lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    suffixes = F.array_distinct(
        F.transform(
            counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
        )
    )
    valid_lengths = F.filter(lengths, lambda n: n <= F.length(path))
    prefixes = F.transform(valid_lengths, lambda n: F.left(path, n))
    return F.flatten(
        F.transform(
            suffixes, lambda suffix: F.transform(prefixes, lambda p: _digest(suffix, p))
        )
    )


def _digest(host: Column, path: Column) -> Column:
    # A URL's host never contains "?", so it is an unambiguous separator.
    return F.sha2(F.concat(host, F.lit("?"), path), 256)


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, -10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
