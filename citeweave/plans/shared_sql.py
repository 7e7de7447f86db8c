"""Common table expressions (CTEs) shared by the plans' SQL definitions (DuckDB dialect)."""

# catalog: the papers table, deduplicated to one row per paper.
CATALOG = "catalog AS (SELECT DISTINCT * FROM papers)"

_BOTH_IDS_IN_CATALOG = """src_id IN (SELECT paper_id FROM catalog)
    AND dst_id IN (SELECT paper_id FROM catalog)"""

# usable: pairs with a valid label and both ids in the catalog. links: the subset with label 1.
VALID_PAIRS = f"""
usable AS (SELECT * FROM labeled_pairs WHERE label IN (0, 1) AND {_BOTH_IDS_IN_CATALOG}),
links AS (SELECT src_id, dst_id FROM usable WHERE label = 1)"""


def distinct_edges(cte_name: str, table: str) -> str:
    """Build a CTE of the distinct edges in ``table`` between catalog papers, without self-loops."""
    return f"""
{cte_name} AS (SELECT DISTINCT src_id, dst_id FROM {table} WHERE src_id != dst_id AND {_BOTH_IDS_IN_CATALOG})"""


# token_lists: the token array for each paper and text field.
TOKEN_LISTS = r"""
texts AS (
    SELECT paper_id, 'title' AS text_field, coalesce(title, '') AS body FROM catalog
    UNION ALL SELECT paper_id, 'abstract', coalesce(abstract, '') FROM catalog),
token_lists AS (
    SELECT paper_id, text_field,
           CASE WHEN regexp_full_match(body, '[\t-\r ]+') THEN []::VARCHAR[]
                ELSE string_split(rtrim(regexp_replace(lower(body), '[\t-\r]', ' ', 'g'), ' '), ' ')
           END AS tokens
    FROM texts)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor} % 4294967296)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + (({value}) >> {32 - bits}))"


# Constants from 32-bit Murmur3. Spark mixes each trailing byte as a separate block.
_MURMUR_BLOCK = _multiply_uint32(
    _rotate_left_uint32(_multiply_uint32("block", 3432918353), 15), 461845907
)
_MURMUR_STATE = f"(({_rotate_left_uint32(f'xor(state, {_MURMUR_BLOCK})', 13)} * 5 + 3864292196) % 4294967296)::UBIGINT"

# uses: one row per token occurrence, with its token_hash.
TOKEN_OCCURRENCES = f"""{TOKEN_LISTS},
plain_uses AS (SELECT paper_id, text_field, unnest(tokens) AS token FROM token_lists),
token_bytes AS (
    SELECT token, strlen(token) AS size,
           [('0x' || substr(hex(token), 2 * i + 1, 2))::BIGINT FOR i IN range(strlen(token))] AS b
    FROM (SELECT DISTINCT token FROM plain_uses)),
token_blocks AS (
    SELECT token, size,
           [42] || [b[4 * i + 1] + (b[4 * i + 2] << 8) + (b[4 * i + 3] << 16) + (b[4 * i + 4] << 24)
                    FOR i IN range(size // 4)]
                || [IF(x > 127, x + 4294967040, x) FOR x IN b[size // 4 * 4 + 1:]] AS blocks
    FROM token_bytes),
token_states AS MATERIALIZED (
    SELECT token,
           xor(list_reduce(blocks::UBIGINT[], lambda state, block: {_MURMUR_STATE}), size::UBIGINT) AS h0
    FROM token_blocks),
token_hashes AS (
    SELECT token, {_multiply_uint32("xor(h0, h0 >> 16)", 2246822507)} AS h1,
           {_multiply_uint32("xor(h1, h1 >> 13)", 3266489909)} AS h2, xor(h2, h2 >> 16)::BIGINT AS h3,
           IF(h3 >= 2147483648, h3 - 4294967296, h3)::INT AS token_hash
    FROM token_states),
uses AS (SELECT plain_uses.*, token_hash FROM plain_uses JOIN token_hashes USING (token))"""


def bucket(width: int | str) -> str:
    """Return the SQL expression that maps ``token_hash`` to one of ``width`` hash buckets."""
    return f"((token_hash % {width} + {width}) % {width})::INT"


def tfidf(abstract_width: int = 1000) -> str:
    """Build the CTEs ``vectors`` (TF-IDF per paper and field) and ``squares`` (squared norms)."""
    return f"""{TOKEN_OCCURRENCES},
term_counts AS (
    SELECT paper_id, text_field,
           {bucket(f"IF(text_field = 'title', 1000, {abstract_width})")} AS bucket,
           count(*) AS term_count
    FROM uses GROUP BY ALL),
vectors AS MATERIALIZED (
    SELECT *, term_count * ln(((SELECT count(*) FROM catalog) + 1)
                              / (count(*) OVER (PARTITION BY text_field, bucket) + 1)) AS weight
    FROM term_counts),
squares AS (
    SELECT paper_id,
           coalesce(sum(weight * weight) FILTER (text_field = 'abstract'), 0) AS abstract_square,
           coalesce(sum(weight * weight) FILTER (text_field = 'title'), 0) AS title_square
    FROM catalog LEFT JOIN vectors USING (paper_id) GROUP BY ALL)"""


def aligned_vectors(pairs: str = "usable") -> str:
    """Build the CTEs ``aligned`` (weights per pair, field and bucket) and ``dots`` (dot products)."""
    return f"""
aligned AS (
    SELECT src_id, dst_id, text_field, bucket,
           sum(IF(paper_id = src_id, weight, 0)) AS a, sum(IF(paper_id = dst_id, weight, 0)) AS b
    FROM (SELECT DISTINCT src_id, dst_id, unnest([src_id, dst_id]) AS paper_id FROM {pairs})
    LEFT JOIN vectors USING (paper_id) GROUP BY ALL),
dots AS (
    SELECT src_id, dst_id,
           coalesce(sum(a * b) FILTER (text_field = 'abstract'), 0) AS abstract_dot,
           coalesce(sum(a * b) FILTER (text_field = 'title'), 0) AS title_dot
    FROM aligned GROUP BY ALL)"""


# cosines: the valid pairs with their abstract and title cosine similarities.
COSINES = f"""{tfidf(2000)}, {aligned_vectors()},
cosines AS (
    SELECT usable.*,
           IF(abstract_dot = 0, 0, abstract_dot / sqrt(s.abstract_square * d.abstract_square))
               AS abstract_cosine,
           IF(title_dot = 0, 0, title_dot / sqrt(s.title_square * d.title_square)) AS title_cosine
    FROM usable JOIN dots USING (src_id, dst_id)
    JOIN squares s ON s.paper_id = src_id JOIN squares d ON d.paper_id = dst_id)"""

# content: the valid pairs with their five content features.
CONTENT_FEATURES = f"""{tfidf()}, {aligned_vectors()},
described AS (
    SELECT *, IF(regexp_full_match(authors, ',+'), [], string_split(rtrim(authors, ','), ',')) names
    FROM catalog),
content AS (
    SELECT usable.*, abstract_dot, title_dot,
           coalesce(list_sum([len([y FOR y IN d.names IF y = x]) FOR x IN s.names]), 0)::BIGINT
               AS shared_authors,
           IF(s.journal = d.journal, 1, 0) AS same_journal,
           abs(s.pub_year::BIGINT - d.pub_year) AS year_gap
    FROM usable JOIN dots USING (src_id, dst_id)
    JOIN described s ON s.paper_id = src_id JOIN described d ON d.paper_id = dst_id)"""

# named: each paper with its normalized, deduplicated author names.
NORMALIZED_AUTHORS = r"""
named AS (
    SELECT paper_id, pub_year,
           list_distinct([nullif(lower(regexp_replace(x, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')), '')
                          FOR x IN string_split(coalesce(authors, ''), ',')]) AS names
    FROM catalog)"""


def graph_feature_ctes(
    cte_name: str, pairs: str = "usable", links: str = "links", hide_own: bool = False
) -> str:
    """Build a CTE of graph features per distinct pair, using both papers' full adjacency lists."""
    exclude_condition = (
        "neighbor_id = IF(paper_id = src_id, dst_id, src_id)" if hide_own else "false"
    )
    return f"""
{cte_name} AS (
    SELECT src_id, dst_id, sum(least(of_src, of_dst))::BIGINT AS common_neighbors,
           count(*) FILTER (of_src > 0 AND of_dst > 0) AS distinct_common_neighbors,
           abs(sum(into_src - into_dst))::BIGINT AS in_degree_gap
    FROM (
        SELECT src_id, dst_id, neighbor_id,
               count(*) FILTER (kept AND paper_id = src_id) AS of_src,
               count(*) FILTER (kept AND paper_id = dst_id) AS of_dst,
               count(*) FILTER (kept AND paper_id = src_id AND inward) AS into_src,
               count(*) FILTER (kept AND paper_id = dst_id AND inward) AS into_dst
        FROM (
            SELECT *, neighbor_id IS NOT NULL AND NOT ({exclude_condition}) AS kept
            FROM (SELECT DISTINCT src_id, dst_id, unnest([src_id, dst_id]) AS paper_id FROM {pairs})
            LEFT JOIN (SELECT src_id AS paper_id, dst_id AS neighbor_id, false AS inward
                       FROM {links}
                       UNION ALL SELECT dst_id, src_id, true FROM {links}) USING (paper_id))
        GROUP BY ALL)
    GROUP BY ALL)"""


# leak_free: the valid pairs with graph features that exclude their own edges to avoid label leakage.
LEAK_FREE_FEATURES = f"""{graph_feature_ctes("hidden", hide_own=True)},
leak_free AS (SELECT * FROM usable JOIN hidden USING (src_id, dst_id))"""

# title_pairs: the paper pairs whose title bucket sets have a Jaccard distance below 0.7.
TITLE_PAIRS = f"""{tfidf()},
title_sets AS (
    SELECT paper_id, bucket, count(*) OVER (PARTITION BY paper_id) AS size
    FROM vectors WHERE text_field = 'title' AND weight > 0),
title_pairs AS (
    SELECT *, 1 - shared_buckets / union_buckets AS distance
    FROM (SELECT a.paper_id AS id_a, b.paper_id AS id_b, count(*)::INT AS shared_buckets,
                 (any_value(a.size + b.size) - count(*))::INT AS union_buckets
          FROM title_sets a JOIN title_sets b ON a.bucket = b.bucket AND a.paper_id < b.paper_id
          GROUP BY ALL)
    WHERE 10 * shared_buckets > 3 * union_buckets)"""

# eras: each dated paper's cluster, center and silhouette under optimal k-means (k=2) on pub_year.
ERAS = """
dated AS (SELECT paper_id, pub_year FROM catalog WHERE pub_year IS NOT NULL),
years AS (SELECT DISTINCT pub_year AS year FROM dated),
best_cut AS (
    SELECT year FROM years, dated GROUP BY year
    ORDER BY round(var_pop(pub_year) FILTER (pub_year <= year) * count(*) FILTER (pub_year <= year)
                   + var_pop(pub_year) FILTER (pub_year > year) * count(*) FILTER (pub_year > year),
                   6) NULLS LAST, year
    LIMIT 1),
sided AS (SELECT *, (pub_year > (SELECT year FROM best_cut))::INT AS cluster_id FROM dated),
year_fit AS (
    SELECT y.pub_year, avg(o.pub_year) FILTER (o.cluster_id = y.cluster_id) AS center,
           sum((y.pub_year::BIGINT - o.pub_year) ** 2) FILTER (o.cluster_id = y.cluster_id)
               / nullif(count(*) FILTER (o.cluster_id = y.cluster_id) - 1, 0) AS a,
           avg((y.pub_year::BIGINT - o.pub_year) ** 2) FILTER (o.cluster_id != y.cluster_id) AS b
    FROM (SELECT DISTINCT pub_year, cluster_id FROM sided) y, sided o GROUP BY y.pub_year),
eras AS (
    SELECT sided.*, center, coalesce((b - a) / greatest(a, b), 0) AS silhouette
    FROM sided JOIN year_fit USING (pub_year))"""

# title_links: similar-title pairs of dated papers, directed from the newer paper to the older.
TITLE_LINKS = f"""{TITLE_PAIRS}, {ERAS},
title_links AS (
    SELECT src_id, dst_id, s.pub_year AS src_year, d.pub_year AS dst_year, distance,
           s.cluster_id AS src_cluster, d.cluster_id AS dst_cluster, shared_buckets, union_buckets
    FROM (SELECT unnest([id_a, id_b]) AS src_id, unnest([id_b, id_a]) AS dst_id, * FROM title_pairs)
    JOIN eras s ON s.paper_id = src_id JOIN eras d ON d.paper_id = dst_id
    WHERE s.pub_year >= d.pub_year)"""

# truth: the deduplicated ground-truth citations.
GROUND_TRUTH = """
truth AS (
    SELECT DISTINCT src_id, dst_id, true AS cited FROM citations
    WHERE src_id IS NOT NULL AND dst_id IS NOT NULL)"""

# winners: the latest update for each changed paper.
LATEST_UPDATES = """
winners AS (
    SELECT * REPLACE (coalesce(withdrawn, false) AS withdrawn) FROM paper_updates
    WHERE paper_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY paper_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that yields 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


LINK_METRICS = f"""{safe_divide("hits", "predicted")} AS link_precision,
       {safe_divide("hits", "true_edges")} AS link_recall,
       {safe_divide("2 * link_precision * link_recall", "link_precision + link_recall")} AS f1"""
