"""Reference SQL for the file-based plans that have an exact result."""

from citeweave.plans.shared_sql import LINK_METRICS, TITLE_LINKS

_CSV_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|[^",][^,]*|)'


def _parse_bigint(expr: str, max_digits: int = 18) -> str:
    return f"IF(regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}'), TRY_CAST({expr} AS BIGINT), NULL)"


_PAPER_CTES = rf"""
paper_fields AS (
    SELECT line_text, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*', 's') AS well_quoted,
           [nullif(IF(x[1] = '"', regexp_replace(x[2:-2], '\\(["\\])', '\1', 'g'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1, 's')] AS f
    FROM paper_lines),
paper_records AS (
    SELECT *, {_parse_bigint("f[1]")} AS paper_id,
           CASE WHEN line_text = '' THEN 'blank' WHEN NOT well_quoted THEN 'bad_quotes'
                WHEN paper_id IS NULL THEN 'bad_id'
                WHEN row_number() OVER (PARTITION BY paper_id, well_quoted
                                        ORDER BY length(line_text) DESC, line_text DESC) > 1
                THEN 'superseded' ELSE 'ok' END AS outcome
    FROM paper_fields),
catalog AS (
    SELECT paper_id, {_parse_bigint("f[2]", 4)}::INT AS pub_year, f[3] AS title, f[4] AS authors,
           f[5] AS journal, f[6] AS abstract
    FROM paper_records WHERE outcome = 'ok')"""

_PAIR_CTES = f"""
pair_records AS (
    SELECT {_parse_bigint("f[1]")} AS src_id, {_parse_bigint("f[2]")} AS dst_id,
           CASE f[3] WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label,
           CASE WHEN line_text = '' THEN 'blank' WHEN src_id IS NULL OR dst_id IS NULL THEN 'bad_id'
                WHEN label IS NULL THEN 'bad_label' ELSE 'ok' END AS outcome
    FROM (SELECT line_text, string_split(line_text, ' ') AS f FROM pair_lines))"""

_CITATION_CTES = f"""
citation_records AS (
    SELECT {_parse_bigint("f[1]")} AS src_id, {_parse_bigint("f[2]")} AS dst_id,
           CASE WHEN line_text = '' THEN 'blank' WHEN line_text LIKE '#%' THEN 'comment'
                WHEN src_id IS NULL OR dst_id IS NULL THEN 'bad_id' ELSE 'ok' END AS outcome
    FROM (SELECT line_text, string_split(line_text, chr(9)) AS f FROM citation_lines)),
edges AS (
    SELECT src_id, dst_id, count(*) AS copies FROM citation_records WHERE outcome = 'ok'
    GROUP BY ALL)"""

INGEST_PAPER_FILE = f"WITH {_PAPER_CTES} SELECT * FROM catalog"

INGEST_PAIR_FILE = f"""
WITH {_PAIR_CTES}
SELECT src_id, dst_id, label, src_id || ' ' || dst_id AS pair_key
FROM pair_records WHERE outcome = 'ok'"""

INGEST_CITATION_FILE = f"WITH {_CITATION_CTES} SELECT * FROM edges"

DELIVERY_QUALITY_REPORT = f"""
WITH {_PAPER_CTES}, {_PAIR_CTES}, {_CITATION_CTES},
outcomes AS (
    SELECT 'papers' AS file_kind, outcome FROM paper_records
    UNION ALL
    SELECT file_kind,
           CASE WHEN outcome != 'ok' THEN outcome
                WHEN src_id NOT IN (SELECT paper_id FROM catalog)
                  OR dst_id NOT IN (SELECT paper_id FROM catalog) THEN 'unknown_paper'
                WHEN src_id = dst_id THEN 'self_pair' ELSE 'ok' END
    FROM (SELECT 'pairs' AS file_kind, src_id, dst_id, outcome FROM pair_records
          UNION ALL SELECT 'citations', src_id, dst_id, outcome FROM citation_records))
SELECT file_kind, outcome, count(*) AS line_count FROM outcomes GROUP BY ALL"""

SIMILARITY_LINK_JOB = f"""
WITH {_PAPER_CTES}, {_CITATION_CTES}, {TITLE_LINKS},
counted AS (
    SELECT (SELECT count(*) FROM catalog) AS papers, (SELECT year FROM best_cut) AS cut_year,
           (SELECT avg(silhouette) FROM eras) AS silhouette,
           (SELECT count(*) FROM edges) AS true_edges, count(*) AS predicted, count(copies) AS hits
    FROM title_links LEFT JOIN edges USING (src_id, dst_id) WHERE src_cluster = dst_cluster)
SELECT *, {LINK_METRICS} FROM counted"""
