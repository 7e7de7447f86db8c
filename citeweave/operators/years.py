"""Clustering papers by publication year.

In one dimension, optimal k-means clusters are contiguous ranges that depend only on the paper count
per year. Spark aggregates that histogram, whose size is bounded by the number of years, and the
driver computes the exact optimum. Unlike iterative k-means, this takes one pass and needs no seed.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.storage import create_small_table

NUM_ERAS = 2
# Sanity limit, well above the number of four-digit years. Exceeding it indicates invalid data.
MAX_DISTINCT_YEARS = 100_000


@dataclass(frozen=True)
class YearHistogram:
    """The distinct ``years`` in ascending order, and the number of ``papers`` in each."""

    years: list[int]
    papers: list[int]

    @classmethod
    def of(cls, papers: DataFrame) -> Self:
        """Build the histogram from papers with a non-null ``pub_year``."""
        counts = papers.filter("pub_year IS NOT NULL").groupBy("pub_year").count()
        rows = counts.orderBy("pub_year").take(MAX_DISTINCT_YEARS + 1)
        if len(rows) > MAX_DISTINCT_YEARS:
            raise ValueError(
                f"pub_year has more than {MAX_DISTINCT_YEARS} distinct values."
            )
        return cls([year for year, _ in rows], [count for _, count in rows])

    def last_years(self, k: int = NUM_ERAS) -> list[int]:
        """Return the last year of each of ``k`` optimal clusters (at most one cluster per year)."""
        return [self.years[end - 1] for end in self._borders(k)[1:]]

    def cluster_id(self, year: Column, k: int = NUM_ERAS) -> Column:
        """Map a year to its cluster ID, starting at 0 for the oldest cluster."""
        return sum(
            ((year > last_year).cast("int") for last_year in self.last_years(k)[:-1]),
            F.lit(0),
        )

    def describe(self, spark: SparkSession, *k_values: int) -> DataFrame:
        """Return the paper count, cluster ID, center and silhouette for each ``k`` and year."""
        rows = [(k, *row) for k in k_values for row in self._describe(k)]
        schema = "k int, pub_year int, papers bigint, cluster_id int, center double"
        return create_small_table(spark, rows, f"{schema}, silhouette double")

    def _borders(self, k: int) -> list[int]:
        """Return the split indices of ``years`` that minimize squared error, including both ends.

        This is equivalent to maximizing the sum of ``(sum of years) ** 2 / papers`` over clusters.
        """
        num_years = len(self.years)
        if k >= num_years:
            return list(range(num_years + 1))
        cum_counts = [0, *accumulate(self.papers)]
        cum_sums = [
            0,
            *accumulate(
                (y - self.years[0]) * n for y, n in zip(self.years, self.papers)
            ),
        ]
        if k == 2:
            # Use exact fractions so that ties resolve to the earliest split.
            def score_split(split: int) -> Fraction:
                left_score = Fraction(cum_sums[split] ** 2, cum_counts[split])
                return left_score + Fraction(
                    (cum_sums[-1] - cum_sums[split]) ** 2,
                    cum_counts[-1] - cum_counts[split],
                )

            return [0, max(range(1, num_years), key=score_split), num_years]

        cum_counts, cum_sums = np.array(cum_counts, float), np.array(cum_sums, float)
        best_score = np.full((k + 1, num_years + 1), -np.inf)
        best_score[0, 0] = 0
        best_start = np.zeros((k + 1, num_years + 1), int)
        for end in range(1, num_years + 1):
            scores = best_score[:-1, :end] + (cum_sums[end] - cum_sums[:end]) ** 2 / (
                cum_counts[end] - cum_counts[:end]
            )
            best_score[1:, end], best_start[1:, end] = scores.max(
                axis=1
            ), scores.argmax(axis=1)
        boundaries = [num_years]
        for num_clusters in range(k, 0, -1):
            boundaries.insert(0, int(best_start[num_clusters, boundaries[0]]))
        return boundaries

    def _describe(self, k: int):
        """Yield the year, paper count, cluster ID, center and silhouette for each year.

        The mean squared distance to a cluster equals the squared distance to its center plus its
        variance.
        """
        years = np.array(self.years, float)
        counts = np.array(self.papers, float)
        spans = [slice(*bounds) for bounds in pairwise(self._borders(k))]
        centers = np.array(
            [np.average(years[span], weights=counts[span]) for span in spans]
        )
        variances = [
            np.average((years[span] - center) ** 2, weights=counts[span])
            for span, center in zip(spans, centers)
        ]
        for cluster, span in enumerate(spans):
            cluster_size = counts[span].sum()
            for year, count in zip(self.years[span], self.papers[span]):
                silhouette = 0.0
                if cluster_size > 1 and len(spans) > 1:
                    distances = (year - centers) ** 2 + variances
                    intra_dist = distances[cluster] * cluster_size / (cluster_size - 1)
                    nearest_dist = np.delete(distances, cluster).min()
                    silhouette = (nearest_dist - intra_dist) / max(
                        intra_dist, nearest_dist
                    )
                yield year, count, cluster, float(centers[cluster]), float(silhouette)


def mean_silhouette() -> Column:
    """Aggregate ``YearHistogram.describe`` rows into a mean silhouette weighted by paper count."""
    return F.expr("sum(papers * silhouette) / sum(papers) AS silhouette")
