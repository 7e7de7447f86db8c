"""SQL definitions of the text plans."""

from citeweave.plans.shared_sql import (
    CATALOG,
    TOKEN_LISTS,
    TOKEN_OCCURRENCES,
    bucket,
    tfidf,
)

_MISSING_FIELD_COUNTS = ", ".join(
    rf"count(DISTINCT paper_id) FILTER (regexp_full_match(coalesce({field}, ''), '[\t-\r ]*'))"
    f" AS no_{field}"
    for field in ("title", "authors", "journal", "abstract")
)

PAPER_FIELD_QUALITY = f"""
SELECT pub_year, count(DISTINCT paper_id) AS papers,
       count(*) - count(DISTINCT paper_id) AS repeated_rows, {_MISSING_FIELD_COUNTS}
FROM papers GROUP BY pub_year"""

PAPER_TOKENS = f"""
WITH {CATALOG}, {TOKEN_LISTS}
SELECT paper_id, t.tokens AS title_tokens, a.tokens AS abstract_tokens
FROM token_lists t JOIN token_lists a USING (paper_id)
WHERE t.text_field = 'title' AND a.text_field = 'abstract'"""

TERM_VOCABULARY = f"""
WITH {CATALOG}, {TOKEN_OCCURRENCES}
SELECT text_field, token, token_hash, {bucket(1000)} AS bucket,
       count(*) AS occurrences, count(DISTINCT paper_id) AS papers
FROM uses GROUP BY ALL"""

HASH_WIDTH_COLLISIONS = f"""
WITH {CATALOG}, {TOKEN_OCCURRENCES},
settings AS (
    SELECT * FROM unnest(['title', 'abstract']) f(text_field),
                  unnest([10, 1000, 2000, 262144]) w(width)),
words AS (SELECT text_field, token, token_hash, count(*) AS uses FROM uses GROUP BY ALL),
buckets AS (
    SELECT text_field, width, {bucket("width")} AS bucket, count(token) AS size,
           coalesce(sum(uses) - max(uses), 0) AS masked
    FROM settings LEFT JOIN words USING (text_field) GROUP BY ALL)
SELECT text_field, width, sum(size)::BIGINT AS tokens, count(bucket) AS used_buckets,
       sum(IF(size > 1, size, 0))::BIGINT AS colliding_tokens, max(size) AS largest_bucket,
       sum(masked)::BIGINT AS masked_occurrences
FROM buckets GROUP BY ALL"""

# weights: the document frequency and IDF weight of every bucket, per field and width.
WEIGHTS = f"""{TOKEN_OCCURRENCES},
settings(text_field, width) AS (
    VALUES ('title', 1000), ('abstract', 10), ('abstract', 1000), ('abstract', 2000)),
users AS (
    SELECT DISTINCT text_field, width, {bucket("width")} AS bucket, paper_id
    FROM uses JOIN settings USING (text_field)),
weights AS (
    SELECT text_field, width, bucket, count(paper_id) AS doc_freq,
           ln(((SELECT count(*) FROM catalog) + 1) / (count(paper_id) + 1)) AS idf
    FROM (SELECT *, unnest(range(width))::INT AS bucket FROM settings)
    LEFT JOIN users USING (text_field, width, bucket) GROUP BY text_field, width, bucket)"""

IDF_WEIGHTS = f"WITH {CATALOG}, {WEIGHTS} SELECT * FROM weights"

TFIDF_VECTORS = f"WITH {CATALOG}, {tfidf()} SELECT * FROM vectors"
