"""Reference SQL (DuckDB dialect) for the free-text jobs over ``text_lines``."""

# Letter-run tokens of the lower-cased line.
TOKENS = "regexp_extract_all(lower(line), '\\p{L}+')"
# Unicode white space (space separators, controls that are white space, NEL).
SPACE = "[\\s\\x{0B}\\x{85}\\p{Z}]"

TEXT_SCAN_SQL = """
SELECT regexp_replace(line, '\\r$', '') AS value FROM text_lines
"""

TEXT_LINE_STATS_SQL = f"""
WITH l AS (SELECT file_name, line, regexp_replace(line, '^{SPACE}+|{SPACE}+$', '', 'g') AS t FROM text_lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE t = '') AS blank_lines,
  CAST(sum(CASE WHEN t = '' THEN 0 ELSE len(regexp_split_to_array(t, '{SPACE}+')) END) AS BIGINT) AS words,
  CAST(sum(length(line)) AS BIGINT) AS chars, CAST(max(length(line)) AS INT) AS longest_line
FROM l GROUP BY file_name
"""

TEXT_FIRST_CHARS_SQL = """
SELECT substring(line, 1, 1) AS first_char, count(*) AS line_count
FROM text_lines WHERE length(line) > 0 GROUP BY 1
"""

TEXT_BAG_OF_WORDS_SQL = f"""
SELECT file_name, term, count(*) AS count
FROM (SELECT file_name, unnest({TOKENS}) AS term FROM text_lines) GROUP BY 1, 2
"""

VOCABULARY = f"""
per_line AS (SELECT line_id, term, count(*) AS c FROM (SELECT line_id, unnest({TOKENS}) AS term FROM text_lines) GROUP BY 1, 2),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY sum(c) DESC, term) - 1 AS INT) AS term_index, term,
         CAST(sum(c) AS BIGINT) AS total_count, count(*) AS doc_count
  FROM per_line GROUP BY term ORDER BY total_count DESC, term LIMIT 1000)"""

TEXT_VOCABULARY_SQL = f"""
WITH {VOCABULARY}
SELECT term_index, term, total_count, doc_count FROM vocab
"""

TEXT_COUNT_VECTORS_SQL = f"""
WITH {VOCABULARY},
hits AS (SELECT line_id, term_index, CAST(c AS DOUBLE) AS c FROM per_line JOIN vocab USING (term))
SELECT l.line_id, 1000 AS size,
  coalesce(list(term_index ORDER BY term_index) FILTER (WHERE term_index IS NOT NULL), []) AS indices,
  coalesce(list(c ORDER BY term_index) FILTER (WHERE term_index IS NOT NULL), []) AS counts
FROM text_lines l LEFT JOIN hits h ON l.line_id = h.line_id
GROUP BY l.line_id
"""
