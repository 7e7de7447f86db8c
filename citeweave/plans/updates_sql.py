"""SQL definitions of the update plans, each fully recomputed rather than updated incrementally."""

from citeweave.plans.shared_sql import (
    CATALOG,
    GROUND_TRUTH,
    VALID_PAIRS,
    LATEST_UPDATES,
    graph_feature_ctes,
)
from citeweave.plans.text_sql import IDF_WEIGHTS, WEIGHTS

MERGE_PAPER_UPDATES = f"""
WITH {LATEST_UPDATES}
SELECT paper_id, pub_year, title, authors, journal, abstract, update_id AS last_update_id
FROM winners WHERE NOT withdrawn
UNION ALL
SELECT DISTINCT paper_id, pub_year, title, authors, journal, abstract, NULL
FROM papers ANTI JOIN winners USING (paper_id)"""

MERGE_CITATION_FEED = f"""
WITH {GROUND_TRUTH},
reported AS (
    SELECT src_id, dst_id, first(report_id ORDER BY received_at, report_id) AS first_report_id,
           count(DISTINCT report_id) AS reports
    FROM citation_feed WHERE src_id IS NOT NULL AND dst_id IS NOT NULL GROUP BY ALL)
SELECT src_id, dst_id, cited IS NULL AS is_new, first_report_id, coalesce(reports, 0) AS reports
FROM truth FULL JOIN reported USING (src_id, dst_id)"""

REFRESH_IDF_WEIGHTS = f"""
SELECT text_field, bucket, before.doc_freq AS old_doc_freq, after.doc_freq, after.papers, after.idf
FROM ({IDF_WEIGHTS}) before
JOIN (WITH catalog AS ({MERGE_PAPER_UPDATES}), {WEIGHTS}
      SELECT *, (SELECT count(*) FROM catalog) AS papers FROM weights) after
USING (text_field, width, bucket) WHERE width = 1000"""

REFRESH_GRAPH_FEATURES = f"""
WITH {CATALOG}, {VALID_PAIRS},
more_links AS (
    FROM links UNION ALL (
        SELECT src_id, dst_id FROM citation_feed
        WHERE src_id IN (SELECT paper_id FROM catalog) AND dst_id IN (SELECT paper_id FROM catalog)
        EXCEPT FROM links)),
{graph_feature_ctes("before")}, {graph_feature_ctes("after", links="more_links")}
SELECT src_id, dst_id,
       before.common_neighbors AS old_common_neighbors,
       after.common_neighbors AS new_common_neighbors,
       before.in_degree_gap AS old_in_degree_gap, after.in_degree_gap AS new_in_degree_gap
FROM before JOIN after USING (src_id, dst_id)
WHERE old_common_neighbors != new_common_neighbors OR old_in_degree_gap != new_in_degree_gap"""
