"""Per-paper attributes in a compact form that is cheap to join onto pairs.

Joining profiles onto pairs is the largest shuffle in the feature jobs. Text is therefore shuffled
in the ``term_codes`` encoding, at less than a byte per word of an abstract, rather than as TF-IDF
vectors. IDF weights are applied only after both texts of a pair have been joined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import hash_buckets, token_hashes
from citeweave.operators import term_codes
from citeweave.operators.pairs import endpoint_columns, join_ends
from citeweave.operators.skew import repartition_if_small
from citeweave.operators.tfidf import HashingConfig, IdfWeights
from citeweave.session import ship_package
from citeweave.sources.storage import materialize

# Rows decoded per batch, small enough for the decoded data to fit in the CPU cache.
ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class PaperProfiles:
    """A table with one row per paper, and the IDF weights for its hashed text fields.

    Methods that return a column compare the TF-IDF vectors of one text field on the output of
    ``attach``. Their results are bitwise identical when the two papers are swapped.
    """

    table: DataFrame
    weights: IdfWeights

    @classmethod
    def fit(cls, papers: DataFrame, settings: Sequence[HashingConfig]) -> Self:
        """Hash each configured text field and fit its IDF weights. Other columns are kept."""
        table = _encode_text_fields(papers, settings)
        used_buckets_udf = F.arrow_udf(term_codes.used_buckets, "array<int>")
        bucket_columns = {
            config: used_buckets_udf(f"{config.text_field}_code") for config in settings
        }
        return cls(table, IdfWeights.count(table, bucket_columns))

    @classmethod
    def with_weights(cls, papers: DataFrame, weights: IdfWeights) -> Self:
        """Build profiles using the IDF weights that a model was trained with."""
        return cls(_encode_text_fields(papers, list(weights.doc_freq)), weights)

    def dated(self) -> Self:
        """Keep only papers with a publication year."""
        return replace(self, table=self.table.filter("pub_year IS NOT NULL"))

    def with_squares(self) -> Self:
        """Add each vector's squared L2 norm as ``<field>_square``."""
        squared_norms = {
            f"{field}_square": self._weighted_sum(
                field, term_codes.squares, F.col(f"{field}_code")
            )
            for field, _ in self.weights.doc_freq
        }
        return replace(self, table=self.table.withColumns(squared_norms))

    def joined(self, other: DataFrame) -> Self:
        """Join the columns of another table that has one row per paper."""
        return replace(self, table=materialize(self.table.join(other, "paper_id")))

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Join both papers' profiles onto each pair, dropping pairs with an unknown paper."""
        return join_ends(repartition_if_small(pairs), self.table, keys_from=pairs)

    def dot(self, field: str) -> Column:
        """Return the dot product of the pair's TF-IDF vectors."""
        return self._weighted_sum(
            field, term_codes.products, *endpoint_columns(f"{field}_code")
        )

    def distance(self, field: str) -> Column:
        """Return the Euclidean distance, summing squared differences to avoid cancellation error."""
        code_columns = endpoint_columns(f"{field}_code")
        return F.sqrt(self._weighted_sum(field, term_codes.squared_gaps, *code_columns))

    def _weighted_sum(
        self, field: str, total: Callable[..., pa.Array], *code_columns: Column
    ) -> Column:
        """Apply the ``term_codes`` reduction ``total``, weighting each bucket by its squared IDF."""
        [config] = (c for c in self.weights.doc_freq if c.text_field == field)
        squared_idf = self.weights.idf(config) ** 2
        batch_size = ROWS_AT_ONCE
        ship_package(self.table.sparkSession)

        @F.arrow_udf("double")
        def weighted_sum(*arrays: pa.Array) -> pa.Array:
            batches = (
                [a.slice(start, batch_size) for a in arrays]
                for start in range(0, len(arrays[0]), batch_size)
            )
            return pa.concat_arrays(
                [total(*batch, weights=squared_idf) for batch in batches]
            )

        return weighted_sum(*code_columns)


def _encode_text_fields(
    papers: DataFrame, settings: Sequence[HashingConfig]
) -> DataFrame:
    ship_package(papers.sparkSession)
    encode_udf = F.arrow_udf(term_codes.encode, "binary")
    code_columns = {
        f"{field}_code": encode_udf(
            F.sort_array(hash_buckets(token_hashes(F.col(field)), num_buckets))
        )
        for field, num_buckets in settings
    }
    return materialize(
        papers.withColumns(code_columns).drop(*(field for field, _ in settings))
    )
