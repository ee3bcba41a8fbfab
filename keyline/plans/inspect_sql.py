"""DuckDB statements of the landing inspections (see :mod:`keyline.plans.inspect`)."""

from keyline.plans.landing_sql import CHECKED, FILES, LINES, SPECS, records_cte, with_ctes

TARGET_SPECS_SQL = with_ctes(SPECS) + "SELECT target, spec_columns AS columns, types, partition_key, clustering_key, loadable FROM specs"

BINDING_CHECK_SQL = (
    with_ctes(FILES, SPECS, CHECKED)
    + "SELECT file_name, target, mode, reason IS NULL AS ok, reason FROM checked"
)

SCAN_DELIMITED_SQL = (
    with_ctes(
        FILES,
        LINES,
        "nio AS (SELECT * FROM files WHERE coalesce(reader, 'NIO') <> 'MappedFile')",
        records_cte("nio"),
    )
    + "SELECT file_name, line_no, fields FROM records"
)

SCAN_COLLAPSED_SQL = (
    with_ctes(
        FILES,
        LINES,
        "mapped AS (SELECT * FROM files WHERE reader = 'MappedFile')",
        records_cte("mapped"),
    )
    + "SELECT file_name, line_no, fields FROM records"
)

PROBE_FIELD_COUNT_SQL = (
    with_ctes(
        FILES,
        LINES,
        """kept AS (
  SELECT l.file_name, l.line_no, len(list_filter(string_split(regexp_replace(l.line, '\\r$', ''), f.sep), lambda x: x <> '')) AS n
  FROM lines l JOIN files f USING (file_name)
  WHERE NOT regexp_full_match(regexp_replace(l.line, '\\r$', ''), '[\\x00-\\x20]*'))""",
    )
    + "SELECT file_name, CAST(arg_min(n, line_no) AS INTEGER) AS n_fields FROM kept GROUP BY file_name"
)

WIDTH_MISMATCH_FILES_SQL = (
    "SELECT p.file_name, p.n_fields, CAST(len(f.columns) AS INTEGER) AS n_bound FROM ("
    + PROBE_FIELD_COUNT_SQL
    + ") p JOIN (SELECT DISTINCT file_name, columns FROM dump_files) f USING (file_name) WHERE p.n_fields <> len(f.columns)"
)

READER_DISAGREEMENTS_SQL = (
    with_ctes(
        FILES,
        LINES,
        records_cte("files", reader="NIO", name="d"),
        records_cte("files", reader="MappedFile", name="c"),
    )
    + """SELECT file_name, line_no,
  CAST(coalesce(len(d.fields), 0) AS INTEGER) AS n_delimited,
  CAST(coalesce(len(c.fields), 0) AS INTEGER) AS n_collapsed
FROM d FULL OUTER JOIN c USING (file_name, line_no)
WHERE d.fields IS DISTINCT FROM c.fields"""
)

REDELIVERED_LINES_SQL = """SELECT file_name, line_no, count(*) AS copies
FROM dump_lines GROUP BY file_name, line_no HAVING count(*) > 1"""

UNLISTED_FILES_SQL = """SELECT file_name, count(DISTINCT line_no) AS n_lines, max(line_no) AS max_line
FROM dump_lines WHERE file_name NOT IN (SELECT file_name FROM dump_files)
GROUP BY file_name"""

BINDING_VARIANTS_SQL = (
    with_ctes(FILES)
    + """SELECT target, mode, columns, count(*) AS n_files, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM files GROUP BY target, mode, columns"""
)

RESENT_FILES_SQL = (
    with_ctes(
        FILES,
        LINES,
        """content AS (
  SELECT file_name, list(line ORDER BY line_no) AS body, count(*) AS n_lines
  FROM lines WHERE file_name IN (SELECT file_name FROM files) GROUP BY file_name)""",
    )
    + """SELECT a.file_name AS file_a, b.file_name AS file_b, a.n_lines,
  (epoch_us(fb.landed_at) - epoch_us(fa.landed_at)) / 1e6 AS later
FROM content a JOIN content b ON a.body = b.body AND a.file_name < b.file_name
JOIN files fa ON fa.file_name = a.file_name JOIN files fb ON fb.file_name = b.file_name"""
)
