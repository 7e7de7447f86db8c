"""SQL definitions of the labeled pair plans."""

from citeweave.plans.shared_sql import CATALOG, VALID_PAIRS

PAIR_GRAPH_EDGES = """
SELECT src_id, dst_id, label, count(*) AS copies,
       CASE WHEN src_id IS NULL OR dst_id IS NULL THEN 'null_id'
            WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
            WHEN src_id NOT IN (SELECT paper_id FROM papers) THEN 'unknown_src'
            WHEN dst_id NOT IN (SELECT paper_id FROM papers) THEN 'unknown_dst'
            ELSE 'valid' END AS status
FROM labeled_pairs GROUP BY src_id, dst_id, label"""

PAPER_NEIGHBORS = f"""
WITH {CATALOG}, {VALID_PAIRS}
SELECT src_id AS paper_id, dst_id AS neighbor_id, count(*) AS multiplicity
FROM (SELECT src_id, dst_id FROM links UNION ALL SELECT dst_id, src_id FROM links) GROUP BY ALL"""

_DEGREES = """
degrees AS (
    SELECT paper_id, count(*) FILTER (label = 1 AND inward) AS in_degree,
           count(*) FILTER (label = 1 AND NOT inward) AS out_degree,
           count(DISTINCT other) FILTER (label = 1) AS distinct_neighbors
    FROM (SELECT src_id AS paper_id, dst_id AS other, label, false AS inward FROM usable
          UNION ALL SELECT dst_id, src_id, label, true FROM usable)
    GROUP BY ALL)"""

PAPER_DEGREES = f"WITH {CATALOG}, {VALID_PAIRS}, {_DEGREES} SELECT * FROM degrees"

PAIR_TRIPLETS = f"""
WITH {CATALOG}, {VALID_PAIRS}, {_DEGREES},
vertices AS (SELECT * FROM catalog JOIN degrees USING (paper_id))
SELECT usable.*,
       s.pub_year AS src_year, s.authors AS src_authors, s.journal AS src_journal,
       s.in_degree AS src_in_degree, s.in_degree + s.out_degree AS src_neighbors,
       d.pub_year AS dst_year, d.authors AS dst_authors, d.journal AS dst_journal,
       d.in_degree AS dst_in_degree, d.in_degree + d.out_degree AS dst_neighbors
FROM usable JOIN vertices s ON s.paper_id = src_id JOIN vertices d ON d.paper_id = dst_id"""

PAIR_TRIAL_SAMPLE = """
SELECT src_id, dst_id, label FROM labeled_pairs
ORDER BY src_id NULLS LAST, dst_id NULLS LAST, label NULLS LAST LIMIT 5000"""
