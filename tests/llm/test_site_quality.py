"""Tests that site-level pooling adjusts document scores in proportion to each site's evidence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import jobs
from chartlake.llm.site_quality import pool_by_site, extract_site_columns
from tests.llm.corpus import make_df

SCORED_SCHEMA = "doc_id long, host string, path string, p_quality double"


def test_pooling_outperforms_weak_classifier_when_site_quality_varies(spark):
    rng = np.random.default_rng(0)
    host_quality = rng.beta(0.6, 0.6, 60).clip(0.02, 0.98)[:, None]
    path_quality = rng.beta(6 * host_quality, 6 * (1 - host_quality), (60, 4))
    hosts = rng.integers(0, 60, 6000)
    paths = rng.integers(0, 4, 6000)
    is_good = rng.random(6000) < path_quality[hosts, paths]
    weak_scores = 1 / (1 + np.exp(-2 * rng.normal(np.where(is_good, 1, -1), 1)))
    rows = zip(
        range(6000), map(str, hosts), map(str, paths), weak_scores.tolist(), strict=True
    )
    pooled_pdf = (
        pool_by_site(make_df(spark, rows, SCORED_SCHEMA))
        .toPandas()
        .sort_values("doc_id")
    )
    assert (pooled_pdf.kept == is_good).mean() > (
        (weak_scores > 0.5) == is_good
    ).mean() + 0.03
    assert ((pooled_pdf.posterior - is_good) ** 2).mean() < 0.8 * (
        (weak_scores - is_good) ** 2
    ).mean()


def test_sparse_sites_shrink_to_prior_and_large_sites_resolve_borderline_pages(spark):
    scored_urls = [("good.org/a/1", 0.95)] * 200 + [("spam.com/a/1", 0.05)] * 200
    scored_urls += [("spam.com/docs/1", 0.95)] * 30 + [("new.net/a/1", 0.05)]
    borderline_urls = [
        "good.org/a/2",
        "spam.com/a/2",
        "spam.com/docs/2",
        "new.net/a/2",
        "alone.net/",
    ]
    rows = [(i, f"http://{url}", 0.5) for i, url in enumerate(borderline_urls)]
    rows += [(5, "http://good.org/b/", None)] + [
        (None, f"http://{url}", p) for url, p in scored_urls
    ]
    pages_df = make_df(spark, rows, "doc_id long, url string, p_quality double")
    pooled_df = pool_by_site(pages_df.withColumns(extract_site_columns(F.col("url"))))
    good, spam, docs, sparse, singleton, unscored = sorted(
        pooled_df.dropna(subset="doc_id").collect()
    )
    assert (
        spam.path_quality
        < 0.1
        < sparse.path_quality
        < singleton.path_quality
        < 0.9
        < good.path_quality
    )
    assert (good.kept, spam.kept, docs.kept, unscored.kept) == (True, False, True, True)
    assert singleton.posterior == pytest.approx(0.5)


def test_scores_are_unchanged_without_between_site_variance(spark):
    rows = [(i, [None, "a"][i % 2], None, [0.9, 0.2][i // 2 % 2]) for i in range(40)]
    for row in pool_by_site(make_df(spark, rows, SCORED_SCHEMA)).collect():
        assert row.posterior == pytest.approx(row.p_quality)


def test_corpus_verdicts_match_labels(spark, sample_dir):
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    verdicts_pdf = (
        jobs.site_quality_verdicts(spark, sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (verdicts_pdf.kept == (verdicts_pdf.quality == 1)).mean() > 0.98
