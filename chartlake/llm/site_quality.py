"""Site-aware document quality scoring using hierarchical empirical Bayes.

The rate of good documents under a path is modelled as Beta-distributed around its host's rate, and
a host's rate around the corpus rate. The prior strength at each level is estimated from the variance
between groups. A small site therefore shrinks toward the global prior, while a large one is dominated
by its own data. Each document's classifier score is then combined with the prior for its path.

All statistics are grouped sums over the whole corpus, partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.frames import join_lookup
from chartlake.llm.url_filter import url_host, url_path
from chartlake.operators.joins import join_on
from chartlake.sources.scratch import as_table

# Bounds on prior strength, in documents. At the upper bound, a level is fully pooled with its parent.
_WEAKEST, _STRONGEST = 2.0, 1e12
_PROBABILITY_EPSILON = 1e-9


def extract_site_columns(url: Column) -> dict[str, Column]:
    """Extract a URL's ``host`` and the first directory of its ``path``, for ``withColumns``."""
    return {
        "host": url_host(url),
        "path": F.regexp_extract(url_path(url), "^/[^/]*/", 0),
    }


def pool_by_site(scored: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Combine each document's classifier score with its site's prior and flag the ones to keep.

    Reads only ``doc_id``, ``host``, ``path`` and ``p_quality``. Adds ``host_quality`` and
    ``path_quality``, the leave-one-out posterior rates of good documents; the document's own
    ``posterior``; and ``kept``, which is true if that posterior is at least ``min_quality``.

    A null host or path forms its own group. A row with a null probability is excluded from the
    statistics and scored by its site alone. Duplicate rows are each counted. Empty input gives empty
    output.
    """
    documents = as_table(scored.select("doc_id", "host", "path", "p_quality"))
    p_quality = F.col("p_quality")
    path_stats = as_table(
        documents.groupBy("host", "path").agg(
            F.count(p_quality).alias("path_rows"),
            F.coalesce(F.sum(p_quality), F.lit(0.0)).alias("path_good"),
        )
    )
    host_stats = as_table(
        path_stats.groupBy("host").agg(
            F.sum("path_rows").alias("host_rows"), F.sum("path_good").alias("host_good")
        )
    )
    site_stats = as_table(
        join_lookup(path_stats, host_stats, ["host"], "path", join=join_on)
    )
    n_rows, n_good = host_stats.agg(F.sum("host_rows"), F.sum("host_good")).first()
    global_prior = n_good / n_rows if n_rows else 0.5
    corpus_counts = F.lit(n_rows or 0), F.lit(n_good or 0.0)
    host_counts = (F.col("host_rows"), F.col("host_good"))
    path_counts = (F.col("path_rows"), F.col("path_good"))
    host_strength = _estimate_prior_strength(host_stats, host_counts, corpus_counts)
    path_strength = _estimate_prior_strength(site_stats, path_counts, host_counts)

    def shrink_to_prior(
        group_counts: tuple[Column, Column], prior: Column, strength: float
    ) -> Column:
        other_rows = group_counts[0] - p_quality.isNotNull().cast("int")
        other_good = group_counts[1] - F.coalesce(p_quality, F.lit(0.0))
        return (other_good + strength * prior) / (other_rows + strength)

    # The classifier's probability already includes the global prior, so replace that with the path's.
    log_likelihood_ratio = _log_odds(
        F.coalesce(p_quality, F.lit(global_prior))
    ) - _log_odds(F.lit(global_prior))
    posterior = 1 / (
        1 + F.exp(-log_likelihood_ratio - _log_odds(F.col("path_quality")))
    )
    return (
        join_lookup(documents, site_stats, ["host", "path"], "doc_id", join=join_on)
        .withColumn(
            "host_quality",
            shrink_to_prior(host_counts, F.lit(global_prior), host_strength),
        )
        .withColumn(
            "path_quality",
            shrink_to_prior(path_counts, F.col("host_quality"), path_strength),
        )
        .select(
            *documents.columns,
            "host_quality",
            "path_quality",
            posterior.alias("posterior")
        )
        .withColumn("kept", F.col("posterior") >= min_quality)
    )


def _estimate_prior_strength(
    group_stats: DataFrame,
    group_counts: tuple[Column, Column],
    parent_counts: tuple[Column, Column],
) -> float:
    """Estimate the strength of the parent prior, in documents, by the method of moments.

    ``group_counts`` and ``parent_counts`` are (total rows, good rows) pairs. With intraclass
    correlation ``rho``, a group's expected squared deviation from the parent rate is its sampling
    variance times ``1 + rho * (n_rows - 1)``. The strength is ``1 / rho - 1``.
    """
    (n_rows, n_good), (parent_rows, parent_good) = group_counts, parent_counts
    parent_rate = F.try_divide(parent_good, parent_rows)
    sampling_var = parent_rate * (1 - parent_rate) * (1 - n_rows / parent_rows)
    excess_var, max_excess_var = (
        group_stats.filter(n_rows > 0)
        .agg(
            F.sum(n_rows * (n_good / n_rows - parent_rate) ** 2 - sampling_var),
            F.sum(sampling_var * (n_rows - 1)),
        )
        .first()
    )
    if not max_excess_var or excess_var <= 0:
        return _STRONGEST
    return min(max(max_excess_var / excess_var - 1, _WEAKEST), _STRONGEST)


def _log_odds(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return F.log(clipped / (1 - clipped))
