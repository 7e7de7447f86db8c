"""SQL definitions of the graph plans that have an exact result."""

from citeweave.plans.shared_sql import (
    CATALOG,
    ERAS,
    VALID_PAIRS,
    safe_divide,
    distinct_edges,
)

_CITATION_GRAPH = f"{CATALOG}, {distinct_edges('edges', 'citations')}"

CITATION_YEAR_GAPS = f"""
WITH {_CITATION_GRAPH}, {ERAS},
gaps AS (
    SELECT s.pub_year::BIGINT - d.pub_year AS signed_gap, count(*) AS edges,
           count(*) FILTER (s.cluster_id = d.cluster_id) AS same_cluster_edges
    FROM edges JOIN eras s ON s.paper_id = src_id JOIN eras d ON d.paper_id = dst_id GROUP BY ALL)
SELECT *, sum(edges) OVER (ORDER BY signed_gap) / sum(edges) OVER () AS cumulative_share
FROM gaps"""

CITATION_COMPONENTS = f"""
WITH RECURSIVE {_CITATION_GRAPH},
undirected AS (FROM edges UNION SELECT dst_id, src_id FROM edges),
lowest(paper_id, component_id) USING KEY (paper_id) AS (
    SELECT paper_id, paper_id FROM catalog
    UNION ALL
    SELECT dst_id, min(changed.component_id)
    FROM lowest changed JOIN undirected ON changed.paper_id = src_id
    JOIN recurring.lowest held ON held.paper_id = dst_id
    WHERE changed.component_id < held.component_id GROUP BY dst_id)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest"""

CITATION_CYCLES = f"""
WITH RECURSIVE {_CITATION_GRAPH},
reaches(src_id, dst_id) AS (
    FROM edges UNION SELECT r.src_id, e.dst_id FROM reaches r JOIN edges e ON r.dst_id = e.src_id),
members AS (
    SELECT src_id AS paper_id, min(dst_id) AS group_id, count(*) AS group_size
    FROM (FROM reaches INTERSECT SELECT dst_id, src_id FROM reaches) GROUP BY ALL),
inner_edges AS (
    SELECT s.group_id, count(*) AS group_edges
    FROM edges JOIN members s ON s.paper_id = src_id JOIN members d ON d.paper_id = dst_id
    WHERE s.group_id = d.group_id GROUP BY ALL)
SELECT members.*, group_edges,
       max(pub_year::BIGINT) OVER whole_group - min(pub_year) OVER whole_group AS year_span
FROM members JOIN inner_edges USING (group_id) JOIN catalog USING (paper_id)
WINDOW whole_group AS (PARTITION BY group_id)"""

CITATION_TRIANGLES = f"""
WITH {_CITATION_GRAPH},
undirected AS (FROM edges UNION SELECT dst_id, src_id FROM edges),
corners AS (
    SELECT a.src_id AS paper_id, count(*) // 2 AS corners, count(DISTINCT a.dst_id) AS sides
    FROM undirected a JOIN undirected b ON a.dst_id = b.src_id
    JOIN undirected c ON b.dst_id = c.src_id AND c.dst_id = a.src_id GROUP BY ALL),
counted AS (
    SELECT paper_id, (SELECT count(*) FROM undirected WHERE src_id = paper_id) AS degree,
           coalesce(corners, 0) AS triangles, coalesce(sides, 0) AS closed_edges
    FROM catalog LEFT JOIN corners USING (paper_id))
SELECT *, {safe_divide("2 * triangles", "degree * (degree - 1)")} AS clustering FROM counted"""

MOST_CITED_PER_YEAR = f"""
WITH {_CITATION_GRAPH}
SELECT pub_year,
       row_number() OVER (PARTITION BY pub_year ORDER BY in_degree DESC, paper_id)::INT AS place,
       paper_id, in_degree, title
FROM catalog
JOIN (SELECT dst_id, count(*) AS in_degree FROM edges GROUP BY ALL) ON paper_id = dst_id
WHERE pub_year IS NOT NULL QUALIFY place <= 10"""

TWO_HOP_LINK_CANDIDATES = f"""
WITH {_CITATION_GRAPH},
reached AS (
    SELECT a.src_id, b.dst_id, count(*) AS paths FROM edges a JOIN edges b ON a.dst_id = b.src_id
    WHERE a.src_id != b.dst_id GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY paths DESC, dst_id)::INT AS place
FROM reached ANTI JOIN edges USING (src_id, dst_id) QUALIFY place <= 10"""

_REQUEST_GRAPH = f"""{CATALOG}, {VALID_PAIRS},
{distinct_edges("edges", "links")}, {distinct_edges("asked", "score_requests")}"""

NEIGHBORHOOD_LINK_SCORES = f"""
WITH {_REQUEST_GRAPH},
neighbors(paper_id, neighbor_id) AS (FROM edges UNION SELECT dst_id, src_id FROM edges),
degrees AS (
    SELECT paper_id, count(neighbor_id) AS degree
    FROM catalog LEFT JOIN neighbors USING (paper_id) GROUP BY ALL),
shared AS (
    SELECT src_id, dst_id, count(degree) AS common_neighbors,
           coalesce(sum(1 / ln(degree)), 0) AS adamic_adar
    FROM asked LEFT JOIN neighbors a ON a.paper_id = src_id
    LEFT JOIN neighbors b ON b.paper_id = dst_id AND b.neighbor_id = a.neighbor_id
    LEFT JOIN degrees ON degrees.paper_id = b.neighbor_id GROUP BY ALL)
SELECT src_id, dst_id, common_neighbors,
       {safe_divide("common_neighbors", "s.degree + d.degree - common_neighbors")} AS neighbor_jaccard,
       adamic_adar, s.degree * d.degree AS degree_product
FROM shared JOIN degrees s ON s.paper_id = src_id JOIN degrees d ON d.paper_id = dst_id"""

REQUEST_PATH_LENGTHS = f"""
WITH RECURSIVE {_REQUEST_GRAPH},
walks(src_id, dst_id, reached, hops) AS (
    SELECT src_id, dst_id, src_id, 0 FROM asked
    UNION ALL
    SELECT w.src_id, w.dst_id, e.dst_id, hops + 1 FROM walks w JOIN edges e ON e.src_id = reached
    WHERE hops < 4 AND NOT (e.src_id = w.src_id AND e.dst_id = w.dst_id)),
arrived AS (
    SELECT src_id, dst_id, hops, count(*) AS paths FROM walks WHERE reached = dst_id GROUP BY ALL)
SELECT src_id, dst_id, min(hops) AS hops, coalesce(arg_min(paths, hops), 0) AS shortest_paths
FROM asked LEFT JOIN arrived USING (src_id, dst_id) GROUP BY ALL"""
