"""SQL definitions of the streaming plans' final output after all input has been processed."""

from citeweave.plans.shared_sql import TOKEN_OCCURRENCES, LATEST_UPDATES, bucket

STREAM_PAPER_CHANGES = f"""
WITH {LATEST_UPDATES}
SELECT paper_id, update_id, withdrawn, pub_year, title, authors, journal, abstract FROM winners"""

STREAM_NEW_PAPER_LINKS = f"""
WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS record_no
    FROM (SELECT NULL::BIGINT AS update_id, paper_id, pub_year, title FROM papers
          UNION
          SELECT update_id, paper_id, pub_year, title FROM paper_updates
          WHERE withdrawn IS NOT TRUE AND paper_id IS NOT NULL
            AND paper_id NOT IN (SELECT paper_id FROM papers))),
catalog AS (SELECT record_no AS paper_id, title, ' ' AS abstract FROM records),
{TOKEN_OCCURRENCES},
members AS (
    SELECT DISTINCT records.* EXCLUDE (title), {bucket(1000)} AS bucket
    FROM uses JOIN records ON uses.paper_id = record_no),
telling AS (
    SELECT bucket FROM members GROUP BY bucket
    HAVING count(*) FILTER (update_id IS NULL) < (SELECT count(DISTINCT paper_id) FROM papers)),
title_sets AS (
    SELECT *, count(*) OVER (PARTITION BY record_no) AS size
    FROM members JOIN telling USING (bucket) WHERE pub_year IS NOT NULL)
SELECT n.update_id, c.paper_id AS catalog_id,
       IF(n.pub_year >= c.pub_year, n.paper_id, c.paper_id) AS src_id,
       IF(n.pub_year >= c.pub_year, c.paper_id, n.paper_id) AS dst_id,
       1 - count(*) / (any_value(n.size + c.size) - count(*)) AS distance
FROM title_sets n JOIN title_sets c USING (bucket)
WHERE n.update_id IS NOT NULL AND c.update_id IS NULL
GROUP BY ALL HAVING 13 * count(*) > 3 * any_value(n.size + c.size)"""

STREAM_IN_DEGREES = """
SELECT dst_id AS paper_id, count(DISTINCT src_id) AS in_degree,
       count(DISTINCT src_id) - count(DISTINCT src_id) FILTER (known) AS gained
FROM (SELECT src_id, dst_id, true AS known FROM citations
      UNION ALL SELECT src_id, dst_id, false FROM citation_feed)
WHERE src_id != dst_id GROUP BY dst_id"""

STREAM_DAILY_CITATIONS = """
SELECT make_timestamp(epoch_us(found_at))::DATE AS found_day, dst_id,
       count(DISTINCT report_id) AS reports, count(DISTINCT src_id) AS citing_papers
FROM citation_feed
WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND received_at <= found_at + INTERVAL 48 HOURS
GROUP BY ALL"""

STREAM_REQUEST_OUTCOMES = """
SELECT request_id, r.src_id, r.dst_id, (count(report_id) > 0)::INT AS label,
       first(report_id ORDER BY found_at, report_id) AS report_id
FROM score_requests r LEFT JOIN citation_feed f
  ON r.src_id = f.src_id AND r.dst_id = f.dst_id
 AND found_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS
WHERE r.src_id IS NOT NULL AND r.dst_id IS NOT NULL AND requested_at IS NOT NULL GROUP BY ALL"""
