"""DuckDB reference queries for the audit tables that can be expressed in plain SQL."""

QUALITY_RULES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT line, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY line ORDER BY place)
), repeated AS (
    SELECT line, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY line, phrase) > 1
), covered AS (
    SELECT line, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT line, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY line
), text_lines AS (
    SELECT line, count(*) AS n_lines, count(*) - count(DISTINCT content) AS n_dup_lines
    FROM (SELECT line, unnest(string_split(body, chr(10))) AS content FROM docs)
    WHERE regexp_matches(content, '[^\x20\x09-\x0D]') GROUP BY line
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_lines, 0) AS n_lines, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN covered USING (line) LEFT JOIN text_lines USING (line)
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 2 * n_dup_lines > n_lines AS failed
    FROM measured
), hosts AS (
    SELECT source, count(*) AS n, sum(failed::INT)::DOUBLE AS failures
    FROM judged WHERE source <> '' GROUP BY source
), moments AS (
    SELECT avg(failures / n) AS mean, avg(1 / n) AS chance,
           var_samp(failures / n) - mean * (1 - mean) * chance AS excess
    FROM hosts
), prior AS (
    SELECT mean, CASE WHEN excess > 0
        THEN least(1000, greatest(2, mean * (1 - mean) * (1 - chance) / excess - 1))
        ELSE 1000 END AS strength
    FROM moments
), rates AS (
    SELECT source, (failures + mean * strength) / (n + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(host_rate, 0) <= 0.5 AS kept, host_rate
FROM judged LEFT JOIN rates USING (source)
"""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER w <= greatest(1, n - 4)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reach JOIN links ON reach.other = links.one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
