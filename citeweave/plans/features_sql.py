"""SQL definitions of the feature plans."""

from citeweave.plans import shared_sql as shared
from citeweave.plans.shared_sql import (
    aligned_vectors,
    safe_divide,
    distinct_edges,
    graph_feature_ctes,
    tfidf,
)

_PAIR_CTES = f"{shared.CATALOG}, {shared.VALID_PAIRS}"

CONTENT_PAIR_FEATURES = (
    f"WITH {_PAIR_CTES}, {shared.CONTENT_FEATURES} SELECT * FROM content"
)

LEAK_FREE_GRAPH_FEATURES = (
    f"WITH {_PAIR_CTES}, {shared.LEAK_FREE_FEATURES} SELECT * FROM leak_free"
)

_TRAIN_AND_SCORE_CTES = f"""{_PAIR_CTES},
stacked AS (
    SELECT 'train' AS pair_role, NULL::BIGINT AS request_id, src_id, dst_id, label FROM usable
    UNION ALL
    SELECT DISTINCT 'score', request_id, src_id, dst_id, NULL FROM score_requests
    WHERE src_id IN (SELECT paper_id FROM catalog) AND dst_id IN (SELECT paper_id FROM catalog)),
{tfidf(2000)}, {aligned_vectors("stacked")}, {graph_feature_ctes("graph", "stacked")},
both_roles AS (
    SELECT stacked.*,
           {safe_divide("abstract_dot", "s.abstract_square * d.abstract_square")} AS abstract_similarity,
           common_neighbors, abs(s.pub_year::BIGINT - d.pub_year) AS year_gap, in_degree_gap
    FROM stacked JOIN dots USING (src_id, dst_id) JOIN graph USING (src_id, dst_id)
    JOIN (FROM squares JOIN catalog USING (paper_id)) s ON s.paper_id = src_id
    JOIN (FROM squares JOIN catalog USING (paper_id)) d ON d.paper_id = dst_id)"""

TRAIN_AND_SCORE_FEATURES = f"WITH {_TRAIN_AND_SCORE_CTES} SELECT * FROM both_roles"


def _minmax_scale(column: str) -> str:
    min_expr, max_expr = (
        f"{agg}({column}) FILTER (pair_role = 'train') OVER ()"
        for agg in ("min", "max")
    )
    return f"IF({min_expr} = {max_expr}, 0.5, ({column} - {min_expr}) / ({max_expr} - {min_expr})) AS {column}"


MINMAX_SCALED_FEATURES = f"""
WITH {_TRAIN_AND_SCORE_CTES}
SELECT pair_role, request_id, src_id, dst_id, label, {_minmax_scale("abstract_similarity")},
       {_minmax_scale("common_neighbors")}, {_minmax_scale("year_gap")}, {_minmax_scale("in_degree_gap")}
FROM both_roles WHERE year_gap IS NOT NULL QUALIFY bool_or(pair_role = 'train') OVER ()"""

L1_SCALED_FEATURES = f"""
WITH {_PAIR_CTES}, {shared.CONTENT_FEATURES}
SELECT src_id, dst_id, label,
       {safe_divide("abstract_dot", "total")} AS abstract_dot, {safe_divide("title_dot", "total")} AS title_dot,
       {safe_divide("shared_authors", "total")} AS shared_authors,
       {safe_divide("same_journal", "total")} AS same_journal, {safe_divide("year_gap", "total")} AS year_gap
FROM (SELECT *, abstract_dot + title_dot + shared_authors + same_journal + year_gap AS total
      FROM content WHERE year_gap IS NOT NULL)"""

PAIR_COSINE_SIMILARITIES = f"WITH {_PAIR_CTES}, {shared.COSINES} SELECT * FROM cosines"

PAIR_EUCLIDEAN_DISTANCES = f"""
WITH {_PAIR_CTES}, {tfidf(2000)}, {aligned_vectors()}
SELECT * FROM usable JOIN (
    SELECT src_id, dst_id,
           sqrt(sum(IF(text_field = 'abstract', (a - b) ** 2, 0))) AS abstract_distance,
           sqrt(sum(IF(text_field = 'title', (a - b) ** 2, 0))) AS title_distance
    FROM aligned GROUP BY ALL) USING (src_id, dst_id)"""


def _jaccard_distance(field: str) -> str:
    intersection_size, union_size = (
        f"count(*) FILTER (text_field = '{field}' AND (a > 0 {operator} b > 0))"
        for operator in ("AND", "OR")
    )
    return f"coalesce(1 - {intersection_size} / nullif({union_size}, 0), 0) AS {field}_distance"


PAIR_JACCARD_DISTANCES = f"""
WITH {_PAIR_CTES}, {tfidf()}, {aligned_vectors()}
SELECT * FROM usable JOIN (
    SELECT src_id, dst_id, {_jaccard_distance("abstract")}, {_jaccard_distance("title")} FROM aligned GROUP BY ALL
) USING (src_id, dst_id)"""

PAIR_AUTHOR_OVERLAP = f"""
WITH {_PAIR_CTES}, {shared.NORMALIZED_AUTHORS}
SELECT usable.*, len(s.names)::INT AS src_names, len(d.names)::INT AS dst_names,
       len(list_intersect(s.names, d.names))::INT AS shared_names
FROM usable JOIN named s ON s.paper_id = src_id JOIN named d ON d.paper_id = dst_id"""

PAIR_PRIOR_CITATIONS = f"""
WITH {_PAIR_CTES}, {distinct_edges("edges", "citations")},
citers AS (SELECT dst_id AS cited, pub_year, journal FROM edges JOIN catalog ON paper_id = src_id)
SELECT usable.*,
       IF(s.pub_year IS NULL, NULL, (
           SELECT count(*) FROM citers c WHERE cited = dst_id AND c.pub_year < s.pub_year
       )) AS prior_citations,
       IF(s.pub_year IS NULL, NULL, (
           SELECT count(*) FROM citers c
           WHERE cited = dst_id AND c.pub_year < s.pub_year AND c.journal = s.journal
       )) AS prior_journal_citations
FROM usable JOIN catalog s ON s.paper_id = src_id"""
