"""DuckDB statement of the proposed notices (see :mod:`keyline.plans.notices`)."""

from keyline.plans.landing_sql import CHECKED, FILES, LINES, SPECS, convert_sql, with_ctes

_TYPES = ("int", "bigint", "double", "float")
_fits = ",\n    ".join(f"list_transform(fields, lambda x: {convert_sql('x', t)} IS NOT NULL) AS is_{t}" for t in _TYPES)
_checks = " ".join(f"WHEN '{t}' THEN is_{t}[i]" for t in _TYPES)

PROPOSE_NOTICES_SQL = (
    with_ctes(
        FILES,
        LINES,
        SPECS,
        CHECKED,
        "seps AS (SELECT DISTINCT sep FROM checked WHERE reason IS NULL)",
        """bindings AS (
  SELECT DISTINCT target, mode, columns, list_transform(columns, lambda c: types[list_position(spec_columns, c)]) AS col_types
  FROM checked WHERE reason IS NULL)""",
        """cut AS (
  SELECT file_name, line_no, sep, scan,
    CASE WHEN scan = 'collapsed' THEN
           (CASE WHEN len(list_filter(string_split(t, sep), lambda x: x <> '')) > 0 THEN list_filter(string_split(t, sep), lambda x: x <> '') END)
         WHEN regexp_full_match(t, '[\\x00-\\x20]*') THEN NULL
         WHEN scan = 'keep_empty' THEN string_split(t, sep)
         WHEN rtrim(t, sep) = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(t, sep), sep) END AS fields
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM lines WHERE file_name NOT IN (SELECT file_name FROM dump_files)) l,
    seps, (SELECT unnest(['delimited', 'keep_empty', 'collapsed']) AS scan) s)""",
        f"""kept AS (
  SELECT *, count(*) OVER (PARTITION BY file_name, sep, scan) AS n_read,
    {_fits}
  FROM cut WHERE fields IS NOT NULL)""",
    )
    + f"""SELECT file_name, target, mode, columns, sep, scan, n_read, count(*) AS n_valid,
  count(*) = max(count(*)) OVER (PARTITION BY file_name) AS best
FROM kept JOIN bindings ON len(fields) = len(columns)
WHERE len(list_filter(range(1, len(columns) + 1), lambda i: NOT CASE col_types[i] {_checks} ELSE TRUE END)) = 0
GROUP BY file_name, target, mode, columns, sep, scan, n_read"""
)
