"""Reference SQL for the evaluation plans that have an exact result."""

from citeweave.plans import shared_sql as shared
from citeweave.plans.shared_sql import LEAK_FREE_FEATURES, safe_divide

_PAIR_CTES = f"{shared.CATALOG}, {shared.VALID_PAIRS}"

_COMBINED_FEATURE_CTES = f"""{_PAIR_CTES}, {shared.CONTENT_FEATURES}, {LEAK_FREE_FEATURES},
combined AS (SELECT * FROM content JOIN hidden USING (src_id, dst_id))"""

_FEATURE_NAMES = """['abstract_dot', 'title_dot', 'shared_authors', 'same_journal', 'year_gap',
    'common_neighbors', 'in_degree_gap']"""
_FEATURE_COLUMNS = """[abstract_dot, title_dot, shared_authors, same_journal, year_gap,
    common_neighbors, in_degree_gap]"""

_FEATURE_VALUES = f"""{_COMBINED_FEATURE_CTES},
feature_values AS (
    SELECT label, unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_COLUMNS}) AS value
    FROM combined)"""

_CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND says_link) AS tp,
    count(*) FILTER (label = 0 AND says_link) AS fp,
    count(*) FILTER (label = 1 AND says_link IS NOT TRUE) AS fn,
    count(*) FILTER (label = 0 AND says_link IS NOT TRUE) AS tn"""

_POSITIVE_F1 = safe_divide("2 * tp", "2 * tp + fp + fn")
_NEGATIVE_F1 = safe_divide("2 * tn", "2 * tn + fp + fn")
_WEIGHTED_F1 = safe_divide(
    f"{_POSITIVE_F1} * (tp + fn) + {_NEGATIVE_F1} * (tn + fp)", "tp + fp + fn + tn"
)

RULE_BASELINE_METRICS = f"""
WITH {_COMBINED_FEATURE_CTES},
verdicts AS (
    SELECT rule_name, label,
           CASE rule_name WHEN 'shared_author' THEN shared_authors >= 1
                          WHEN 'same_journal' THEN same_journal = 1
                          WHEN 'close_years' THEN year_gap < 4
                          ELSE common_neighbors >= 1 END AS says_link
    FROM unnest(['shared_author', 'same_journal', 'close_years', 'common_neighbor']) r(rule_name)
    LEFT JOIN combined ON true)
SELECT *, {safe_divide("tp + tn", "tp + fp + fn + tn")} AS accuracy, {_POSITIVE_F1} AS positive_f1,
       {_WEIGHTED_F1} AS weighted_f1
FROM (SELECT rule_name, {_CONFUSION_COUNTS} FROM verdicts GROUP BY ALL)"""

RULE_METRICS_BY_SLICE = f"""
WITH {_PAIR_CTES}, {LEAK_FREE_FEATURES},
verdicts AS (
    SELECT unnest(['year', 'journal']) AS slice_kind,
           unnest([pub_year::VARCHAR, journal]) AS slice_value,
           label, common_neighbors >= 1 AS says_link
    FROM leak_free JOIN catalog ON paper_id = src_id)
SELECT *, {_WEIGHTED_F1} AS weighted_f1
FROM (SELECT slice_kind, slice_value, {_CONFUSION_COUNTS} FROM verdicts GROUP BY ALL)"""

FEATURE_AUC = f"""
WITH {_FEATURE_VALUES},
ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank FROM feature_values
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value, 6) NULLS LAST))
SELECT feature, count(value) FILTER (label = 1) AS positives,
       count(value) FILTER (label = 0) AS negatives,
       (sum(mean_rank) FILTER (label = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM unnest({_FEATURE_NAMES}) f(feature) LEFT JOIN ranked USING (feature) GROUP BY feature"""

FEATURE_PROFILE_BY_LABEL = f"""
WITH {_FEATURE_VALUES}
SELECT feature, label, count(*) AS pairs, count(*) - count(value) AS null_pairs,
       count(*) FILTER (value = 0) AS zero_pairs, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_pop(value) AS stddev_value
FROM feature_values GROUP BY ALL"""

# Requests are unioned into the usable pairs with a null label, so they get features but add no edges.
REQUEST_FEATURE_DRIFT = f"""
WITH {shared.CATALOG},
usable AS (
    FROM (FROM labeled_pairs WHERE label IN (0, 1)
          UNION ALL SELECT src_id, dst_id, NULL FROM (SELECT DISTINCT * FROM score_requests))
    WHERE src_id IN (SELECT paper_id FROM catalog) AND dst_id IN (SELECT paper_id FROM catalog)),
links AS (SELECT src_id, dst_id FROM usable WHERE label = 1),
{shared.CONTENT_FEATURES}, {LEAK_FREE_FEATURES},
levels AS (
    SELECT feature, round(value, 6) AS level, count(label) AS train,
           count(*) - count(label) AS request
    FROM (SELECT label, unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_COLUMNS}) AS value
          FROM content JOIN hidden USING (src_id, dst_id) WHERE year_gap IS NOT NULL)
    GROUP BY ALL),
gaps AS (
    SELECT *, sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
              - sum(request) OVER up_to / nullif(sum(request) OVER whole, 0) AS gap
    FROM levels
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY level))
SELECT feature, coalesce(sum(train), 0)::BIGINT AS train_pairs,
       coalesce(sum(request), 0)::BIGINT AS request_pairs,
       sum(level * train) / nullif(train_pairs, 0) AS train_mean,
       sum(level * request) / nullif(request_pairs, 0) AS request_mean,
       max(abs(gap)) AS ks_distance
FROM unnest({_FEATURE_NAMES}) f(feature) LEFT JOIN gaps USING (feature) GROUP BY feature"""

SIMILARITY_THRESHOLD_CURVE = f"""
WITH {_PAIR_CTES}, {shared.COSINES},
counted AS (
    SELECT DISTINCT min_score, count(*) OVER at_least AS predicted,
           (sum(label) OVER at_least)::BIGINT AS hits, sum(label) OVER () AS true_edges
    FROM (SELECT label, round(abstract_cosine * 10000)::INT AS min_score FROM cosines)
    WINDOW at_least AS (ORDER BY min_score DESC))
SELECT min_score, predicted, hits, {shared.LINK_METRICS} FROM counted"""

REFERENCE_RANKING_QUALITY = f"""
WITH {_PAIR_CTES}, {LEAK_FREE_FEATURES},
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(label) OVER best_first AS found
    FROM (SELECT src_id, dst_id, common_neighbors, max(label) AS label FROM leak_free GROUP BY ALL)
    WINDOW best_first AS (PARTITION BY src_id ORDER BY common_neighbors DESC, dst_id))
SELECT src_id, count(*) AS candidates, sum(label)::BIGINT AS relevant,
       count(*) FILTER (label = 1 AND place <= 5) AS hits_at_5,
       1 / min(place) FILTER (label = 1) AS reciprocal_rank,
       avg(found / place) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY src_id HAVING relevant > 0"""

LABEL_TRUTH_AUDIT = f"""
WITH {shared.GROUND_TRUTH},
labeled AS (
    SELECT src_id, dst_id, count(*) AS copies,
           CASE avg(label) WHEN 1 THEN 'link' WHEN 0 THEN 'no_link' ELSE 'both' END AS verdict
    FROM labeled_pairs WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND label IN (0, 1)
    GROUP BY ALL),
swapped AS (SELECT dst_id AS src_id, src_id AS dst_id, true AS reversed FROM truth)
SELECT coalesce(verdict, 'unlabeled') AS labeled_as,
       CASE WHEN cited THEN 'cited' WHEN reversed THEN 'reversed' ELSE 'absent' END AS truth,
       count(*) AS pairs, coalesce(sum(copies), 0)::BIGINT AS labeled_rows
FROM (FROM labeled FULL JOIN truth USING (src_id, dst_id)) LEFT JOIN swapped USING (src_id, dst_id)
GROUP BY ALL"""
