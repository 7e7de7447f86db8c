"""SQL definitions of the exact (non-approximate) similarity plans."""

from citeweave.plans import shared_sql as shared
from citeweave.plans.shared_sql import CATALOG, LINK_METRICS, TITLE_LINKS, GROUND_TRUTH

TITLE_JACCARD_JOIN = f"WITH {CATALOG}, {shared.TITLE_PAIRS} SELECT * FROM title_pairs"

TITLE_EUCLIDEAN_JOIN = f"""
WITH {CATALOG}, {shared.tfidf()},
titles AS (SELECT * FROM vectors JOIN squares USING (paper_id) WHERE text_field = 'title'),
near AS (
    SELECT a.paper_id AS src_id, b.paper_id AS dst_id
    FROM titles a JOIN titles b ON a.bucket = b.bucket AND a.paper_id < b.paper_id GROUP BY ALL
    HAVING any_value(a.title_square + b.title_square) - 2 * sum(a.weight * b.weight) < 1
    UNION
    SELECT a.paper_id, b.paper_id FROM squares a JOIN squares b ON a.paper_id < b.paper_id
    WHERE a.title_square < 1 AND b.title_square < 1),
{shared.aligned_vectors("near")}
SELECT src_id AS id_a, dst_id AS id_b,
       sqrt(sum(IF(text_field = 'title', (a - b) ** 2, 0))) AS distance
FROM aligned GROUP BY ALL HAVING distance < 0.7"""

TITLE_LINK_CANDIDATES = f"""
WITH {CATALOG}, {TITLE_LINKS}
SELECT * EXCLUDE (shared_buckets, union_buckets), (src_cluster = dst_cluster)::INT AS prediction
FROM title_links"""

_PROPOSED_LINKS = f"""{CATALOG}, {TITLE_LINKS},
proposed AS (
    SELECT src_id, dst_id, src_year, dst_year, src_cluster AS cluster_id, distance
    FROM title_links WHERE src_cluster = dst_cluster)"""

SIMILAR_TITLE_LINKS = f"WITH {_PROPOSED_LINKS} SELECT * FROM proposed"

MATCH_GROUND_TRUTH = f"""
WITH {_PROPOSED_LINKS}, {GROUND_TRUTH}
SELECT proposed.*, cited IS NOT NULL AS is_cited
FROM proposed LEFT JOIN truth USING (src_id, dst_id)"""

LINK_PRECISION_RECALL_F1 = f"""
WITH {_PROPOSED_LINKS}, {GROUND_TRUTH},
judged AS (SELECT * FROM proposed LEFT JOIN truth USING (src_id, dst_id)),
counted AS (
    SELECT 'distinct' AS counting, count(*) AS predicted, count(cited) AS hits FROM judged
    UNION ALL
    SELECT 'per_match', count(*), count(cited)
    FROM (FROM judged UNION ALL FROM judged WHERE src_year != dst_year))
SELECT counting, true_edges, predicted, hits, {LINK_METRICS}
FROM counted, (SELECT count(*) AS true_edges FROM truth)"""

SIMILARITY_RULE_SWEEP = f"""
WITH {CATALOG}, {TITLE_LINKS}, {GROUND_TRUTH},
settings AS (
    SELECT * FROM unnest([1, 2, 3, 4, 5, 6, 7]) l(limit_tenths),
                  unnest(['any', 'same_cluster', 'same_cluster_close']) r(rule_name)),
counted AS (
    SELECT limit_tenths, rule_name, count(src_id) AS predicted,
           (SELECT count(*) FROM truth) AS true_edges, count(cited) AS hits
    FROM settings LEFT JOIN (FROM title_links LEFT JOIN truth USING (src_id, dst_id))
      ON 10 * (union_buckets - shared_buckets) < limit_tenths * union_buckets
     AND (rule_name = 'any' OR src_cluster = dst_cluster)
     AND (rule_name != 'same_cluster_close' OR src_year::BIGINT - dst_year < 4)
    GROUP BY limit_tenths, rule_name)
SELECT *, {LINK_METRICS} FROM counted"""

SHARED_AUTHOR_LINKS = f"""
WITH {CATALOG}, {shared.NORMALIZED_AUTHORS}, {GROUND_TRUTH},
bylines AS (SELECT paper_id, pub_year, unnest(names) AS name FROM named),
proposed AS (
    SELECT s.paper_id AS src_id, d.paper_id AS dst_id, count(*)::INT AS shared_names
    FROM bylines s JOIN bylines d USING (name)
    WHERE s.paper_id != d.paper_id AND s.pub_year >= d.pub_year GROUP BY ALL HAVING count(*) >= 2)
SELECT proposed.*, cited IS NOT NULL AS is_cited
FROM proposed LEFT JOIN truth USING (src_id, dst_id)"""
