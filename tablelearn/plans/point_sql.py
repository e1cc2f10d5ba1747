"""Reference SQL (DuckDB dialect) for the point parsers and clustering jobs.

The parsing rules are stated again with DuckDB list functions: trim white
space, skip blank lines, split on runs of white space, check every token.
"""

NUMBER = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _tokens(table: str, comma: bool = False) -> str:
    seps = "[\\s,]+" if comma else "\\s+"
    trim = "'^[\\s,]+|[\\s,]+$'" if comma else "'^\\s+|\\s+$'"
    return f"""
t AS (SELECT line_id, regexp_replace(line, {trim}, '', 'g') AS s FROM {table}),
tok AS (SELECT line_id, string_split_regex(s, '{seps}') AS tok FROM t WHERE s <> '')"""


def libsvm_good(table: str) -> str:
    """CTEs ending in ``good`` (line_id, label, idx, val, indices, vals, max_i) and ``sized`` with ``size``."""
    return f"""{_tokens(table)},
e AS (SELECT line_id, tok[1] AS label_tok, tok[2:] AS ent FROM tok),
v AS (SELECT line_id, label_tok, ent,
        list_transform(ent, lambda x: TRY_CAST(split_part(x, ':', 1) AS INT)) AS idx,
        list_transform(ent, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS val FROM e),
good AS (
  SELECT line_id, CAST(label_tok AS DOUBLE) AS label, idx, val,
    list_transform(list_filter(list_zip(idx, val), lambda z: z[2] <> 0), lambda z: z[1] - 1) AS indices,
    list_transform(list_filter(list_zip(idx, val), lambda z: z[2] <> 0), lambda z: z[2]) AS vals,
    coalesce(list_max(idx), 0) AS max_i
  FROM v
  WHERE regexp_full_match(label_tok, '{NUMBER}')
    AND coalesce(list_bool_and(list_transform(ent, lambda x: regexp_full_match(x, '[0-9]+:{NUMBER}'))), true)
    AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)), true)
    AND idx = list_sort(list_distinct(idx))
),
sized AS (SELECT *, CAST(max(max_i) OVER () AS INT) AS size FROM good)"""


LIBSVM_PARSE_SQL = f"""
WITH {libsvm_good('libsvm_points')}
SELECT line_id, label, size, indices, vals AS "values" FROM sized
"""

LIBSVM_DENSE_VECTORS_SQL = f"""
WITH {libsvm_good('libsvm_points')}
SELECT line_id, label,
  list_transform(range(size), lambda j: coalesce(list_extract(vals, list_position(indices, CAST(j AS INT))), 0.0)) AS features
FROM sized
"""

TERM_COUNTS_PARSE_SQL = f"""
WITH {libsvm_good('term_counts')}
SELECT line_id, CAST(label AS BIGINT) AS doc_no, size, indices, vals AS counts,
       coalesce(list_sum(vals), 0.0) AS tokens
FROM sized
"""


def _width_row(table: str) -> str:
    return f"""(WITH {libsvm_good(table)}
  SELECT '{table}' AS table_name, count(*) AS good_lines, CAST(max(max_i) AS INT) AS width,
    CAST(min(len(indices)) AS INT) AS min_entries, CAST(max(len(indices)) AS INT) AS max_entries,
    CAST(min(CASE WHEN len(indices) > 0 THEN indices[-1] + 1 END) AS INT) AS min_last_index,
    CAST(max(CASE WHEN len(indices) > 0 THEN indices[-1] + 1 END) AS INT) AS max_last_index
  FROM good)"""


POINT_VECTOR_WIDTH_SQL = f"""
{_width_row('libsvm_points')} UNION ALL {_width_row('cluster_points')} UNION ALL {_width_row('term_counts')}
"""


def dense_good(table: str, width: int, comma: bool = False) -> str:
    return f"""{_tokens(table, comma)},
good AS (
  SELECT line_id, CAST(tok[1] AS DOUBLE) AS label, list_transform(tok[2:], lambda x: CAST(x AS DOUBLE)) AS features
  FROM tok
  WHERE list_bool_and(list_transform(tok, lambda x: regexp_full_match(x, '{NUMBER}'))) AND len(tok) - 1 = {width}
)"""


DENSE_POINTS_PARSE_SQL = f"""
WITH {dense_good('dense_points', 16)}
SELECT line_id, label, features FROM good
"""

LPSA_POINTS_PARSE_SQL = f"""
WITH {dense_good('lpsa_points', 8, comma=True)}
SELECT line_id, label, features FROM good
"""

CLUSTER_POINTS_POSITIONAL_PARSE_SQL = f"""
WITH {_tokens('cluster_points')}
SELECT line_id, list_transform(tok[2:], lambda x: CAST(regexp_extract(x, '^[^:]*:(.*)$', 1) AS DOUBLE)) AS features
FROM tok
WHERE len(tok) > 1 AND list_bool_and(list_transform(tok[2:], lambda x: regexp_full_match(x, '[^:]*:{NUMBER}')))
"""

# Dense weights of the default classifier: +1 for features 1-8, -1 for 9-16.
DENSE_POINTS_EVAL_SQL = f"""
WITH {dense_good('dense_points', 16)},
s AS (SELECT label, list_sum(list_transform(range(16), lambda j: features[j + 1] * CASE WHEN j < 8 THEN 1.0 ELSE -1.0 END)) AS margin
      FROM good),
p AS (SELECT label, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM s),
c AS (SELECT label AS y, prediction AS yhat, count(*) AS n FROM p GROUP BY 1, 2),
cls AS (SELECT y AS cls, sum(n) AS true_n FROM c GROUP BY 1),
per AS (
  SELECT cls, true_n,
    coalesce((SELECT sum(n) FROM c WHERE y = cls AND yhat = cls), 0) AS tp,
    coalesce((SELECT sum(n) FROM c WHERE yhat = cls), 0) AS pred_n FROM cls),
m AS (
  SELECT sum(true_n) AS total,
    sum(tp) / sum(true_n) AS accuracy,
    sum(true_n * CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0 END) / sum(true_n) AS prec,
    sum(true_n * tp / true_n) / sum(true_n) AS rec,
    sum(true_n * CASE WHEN pred_n > 0 AND tp > 0 THEN 2 * (tp / pred_n) * (tp / true_n) / ((tp / pred_n) + (tp / true_n)) ELSE 0 END)
      / sum(true_n) AS f1
  FROM per),
auc AS (
  SELECT CASE WHEN sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) = 0 OR sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) = 0 THEN NULL
    ELSE (sum(CASE WHEN label = 1 THEN r ELSE 0 END) - sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) * (sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) + 1) / 2.0)
         / (sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) * sum(CASE WHEN label = 1 THEN 0 ELSE 1 END)) END AS auc
  FROM (SELECT label, rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2.0 AS r FROM p))
SELECT 'rows' AS metric, CAST(total AS DOUBLE) AS value FROM m
UNION ALL SELECT 'error_rate', 1 - accuracy FROM m
UNION ALL SELECT 'accuracy', accuracy FROM m
UNION ALL SELECT 'precision', prec FROM m
UNION ALL SELECT 'recall', rec FROM m
UNION ALL SELECT 'f1', f1 FROM m
UNION ALL SELECT 'auc', auc FROM auc
"""

# Nearest of the default centroids (0: origin, 1: (9,9,9), 2: (0,9,0), 3: (9,0,9)); ties to the smaller id.
CLUSTER_POINTS = f"""
{libsvm_good('cluster_points')},
pts AS (
  SELECT line_id,
    list_transform(range(size), lambda j: coalesce(list_extract(vals, list_position(indices, CAST(j AS INT))), 0.0)) AS x
  FROM sized),
cent AS (SELECT * FROM (VALUES (0, [0.0, 0.0, 0.0]), (1, [9.0, 9.0, 9.0]), (2, [0.0, 9.0, 0.0]), (3, [9.0, 0.0, 9.0])) c(cluster, center)),
dist AS (
  SELECT line_id, x, cluster,
    list_sum(list_transform(range(len(center)), lambda j: (coalesce(x[j + 1], 0.0) - center[j + 1]) ^ 2)) AS distance_sq
  FROM pts, cent),
best AS (
  SELECT d.line_id, d.x, min(d.cluster) AS cluster, min(d.distance_sq) AS distance_sq
  FROM dist d JOIN (SELECT line_id, min(distance_sq) AS m FROM dist GROUP BY line_id) b
    ON d.line_id = b.line_id AND d.distance_sq = b.m
  GROUP BY d.line_id, d.x)"""

CLUSTER_ASSIGN_SQL = f"""
WITH {CLUSTER_POINTS}
SELECT line_id, cluster, distance_sq FROM best
"""

CLUSTER_SUMMARY_SQL = f"""
WITH {CLUSTER_POINTS}
SELECT cluster, count(*) AS size, avg(x[1]) AS mean_1, avg(x[2]) AS mean_2, avg(x[3]) AS mean_3, sum(distance_sq) AS cost
FROM best GROUP BY cluster ORDER BY cluster
"""

# Pairwise definition of the squared-Euclidean silhouette.
CLUSTER_SILHOUETTE_SQL = f"""
WITH {CLUSTER_POINTS},
sizes AS (SELECT cluster, count(*) AS n FROM best GROUP BY cluster),
pair AS (
  SELECT a.line_id, a.cluster AS own, b.cluster AS other, avg((a.x[1] - b.x[1]) ^ 2 + (a.x[2] - b.x[2]) ^ 2 + (a.x[3] - b.x[3]) ^ 2) AS mean_all,
         sum((a.x[1] - b.x[1]) ^ 2 + (a.x[2] - b.x[2]) ^ 2 + (a.x[3] - b.x[3]) ^ 2) AS total
  FROM best a, best b GROUP BY a.line_id, a.cluster, b.cluster),
ab AS (
  SELECT p.line_id, s.n AS n_own,
    max(CASE WHEN p.other = p.own THEN p.total / nullif(s.n - 1, 0) END) AS a,
    min(CASE WHEN p.other <> p.own THEN p.mean_all END) AS b
  FROM pair p JOIN sizes s ON s.cluster = p.own GROUP BY p.line_id, s.n),
si AS (SELECT CASE WHEN n_own <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT (SELECT count(*) FROM best) AS points, CAST((SELECT count(*) FROM sizes) AS INT) AS clusters,
  CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE (SELECT avg(s) FROM si) END AS silhouette
"""

LIBSVM_QUARANTINE_SQL = f"""
WITH {_tokens('libsvm_points')},
e AS (SELECT line_id, tok[1] AS label_tok, tok[2:] AS ent FROM tok),
v AS (SELECT line_id, label_tok, ent, list_transform(ent, lambda x: TRY_CAST(split_part(x, ':', 1) AS INT)) AS idx FROM e),
r AS (
  SELECT line_id,
    CASE WHEN NOT regexp_full_match(label_tok, '{NUMBER}') THEN 'bad_label'
         WHEN NOT coalesce(list_bool_and(list_transform(ent, lambda x: regexp_full_match(x, '[0-9]+:{NUMBER}'))), true) THEN 'bad_entry'
         WHEN NOT coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)), true) THEN 'index_below_one'
         WHEN idx <> list_sort(list_distinct(idx)) THEN 'not_ascending' END AS reason
  FROM v)
SELECT line_id, reason FROM r WHERE reason IS NOT NULL
"""


def _file_rows(table: str, good: str) -> str:
    """Counts per file of one table; ``good`` selects line_id and the features of its good lines."""
    return f"""
SELECT '{table}' AS dataset, file_name, count(*) AS lines,
       count(*) FILTER (WHERE trim(line, E' \\t\\r') = '') AS blank_lines, count(g.line_id) AS good_lines,
       count(*) FILTER (WHERE trim(line, E' \\t\\r') <> '' AND g.line_id IS NULL) AS bad_lines,
       CAST(coalesce(sum(len(list_filter(g.x, lambda v: v <> 0))), 0) AS BIGINT) AS nonzero_values
FROM {table} l LEFT JOIN ({good}) g USING (line_id) GROUP BY file_name"""


POINT_FILES_LOAD_SQL = " UNION ALL ".join(
    [
        _file_rows(t, f"WITH {libsvm_good(t)} SELECT line_id, vals AS x FROM good")
        for t in ("libsvm_points", "cluster_points", "term_counts")
    ]
    + [
        _file_rows("dense_points", f"SELECT line_id, features AS x FROM ({DENSE_POINTS_PARSE_SQL})"),
        _file_rows("lpsa_points", f"SELECT line_id, features AS x FROM ({LPSA_POINTS_PARSE_SQL})"),
    ]
)
