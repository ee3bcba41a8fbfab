"""DuckDB SQL fragments that restate the loader's rules over the landing tables.

These are an independent statement of what the landing-zone jobs compute,
written in plain SQL over the tables registered under their own names
(``dump_files``, ``dump_lines``, ``target_columns``, ``particle_table``,
``load_log``).  The tests run them with DuckDB and compare with the Spark
jobs.  They are built from small pieces so that every query's SQL reads
the same way: distinct files, distinct lines, the binding check, records
by reader, and typed trajectory records.
"""

from __future__ import annotations

#: Characters U+0001..U+0020, which Java trims around a floating-point literal.
_WS = "||".join(f"chr({i})" for i in range(1, 33))

_FLOAT_RE = (
    r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)


def int_sql(tok: str, sql_type: str = "BIGINT") -> str:
    """Strict integer conversion of a token expression."""
    return f"(CASE WHEN regexp_full_match({tok}, '[+-]?[0-9]+') THEN TRY_CAST({tok} AS {sql_type}) END)"


def float_sql(tok: str, sql_type: str = "DOUBLE") -> str:
    """Java floating-point literal conversion of a token expression."""
    t = f"trim({tok}, {_WS})"
    mant = f"regexp_extract({t}, '0[xX]([0-9a-fA-F]*\\.?[0-9a-fA-F]*)[pP]', 1)"
    frac = f"(CASE WHEN contains({mant}, '.') THEN length(split_part({mant}, '.', 2)) ELSE 0 END)"
    digits = f"replace({mant}, '.', '')"
    exp = f"TRY_CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)"
    sign = f"(CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END)"
    hexval = (
        f"CAST({sign} * CAST(TRY_CAST('0x' || (CASE WHEN {digits} = '' THEN '0' ELSE {digits} END) AS HUGEINT) AS DOUBLE)"
        f" * pow(2, {exp} - 4 * {frac}) AS {sql_type})"
    )
    dec = f"TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS {sql_type})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_FLOAT_RE}') THEN "
        f"(CASE WHEN regexp_full_match({t}, '[+-]?0[xX].*') THEN {hexval} ELSE {dec} END) END)"
    )


def convert_sql(tok: str, catalog_type: str) -> str:
    """Conversion of a token to a catalog type."""
    if catalog_type == "int":
        return int_sql(tok, "INTEGER")
    if catalog_type == "bigint":
        return int_sql(tok, "BIGINT")
    if catalog_type == "double":
        return float_sql(tok, "DOUBLE")
    if catalog_type == "float":
        return float_sql(tok, "FLOAT")
    if catalog_type == "text":
        return tok
    raise ValueError(catalog_type)


#: Declared columns of the trajectory table, in order, with catalog types.
PARTICLE_COLUMNS = [
    ("part_id", "bigint"),
    ("time", "double"),
    ("block", "text"),
    ("family", "int"),
    ("par_type", "int"),
    ("subdom", "int"),
    ("xcoord", "double"),
    ("xvelo", "double"),
    ("ycoord", "double"),
    ("yvelo", "double"),
    ("zcoord", "double"),
    ("zvelo", "double"),
]
PARTICLE_NAMES = [c for c, _ in PARTICLE_COLUMNS]
#: The trajectory columns bound by insert files (all but the free-text block).
INSERT_NAMES = [c for c in PARTICLE_NAMES if c != "block"]

FILES = "files AS (SELECT DISTINCT file_name, target, mode, columns, sep, reader, landed_at FROM dump_files)"
LINES = "lines AS (SELECT DISTINCT file_name, line_no, line FROM dump_lines)"

SPECS = """specs AS (
  SELECT target,
         list(column_name ORDER BY position) AS spec_columns,
         list(data_type ORDER BY position) AS types,
         coalesce(list(column_name ORDER BY key_position) FILTER (WHERE key_role = 'partition'), []) AS partition_key,
         coalesce(list(column_name ORDER BY key_position) FILTER (WHERE key_role = 'clustering'), []) AS clustering_key,
         coalesce(list(column_name ORDER BY position) FILTER (WHERE data_type IN ('int','bigint','double','float','text')), []) AS loadable
  FROM (SELECT DISTINCT target, position, column_name, data_type, key_role, key_position FROM target_columns)
  GROUP BY target)"""

CHECKED = """checked AS (
  SELECT f.*, s.spec_columns, s.types, s.partition_key, s.clustering_key, s.loadable,
    CASE
      WHEN s.target IS NULL THEN 'unknown_target'
      WHEN length(f.sep) <> 1 THEN 'bad_sep'
      WHEN f.reader IS NOT NULL AND f.reader NOT IN ('NIO', 'MappedFile') THEN 'unknown_reader'
      WHEN len(f.columns) = 0 THEN 'no_columns'
      WHEN len(list_filter(f.columns, lambda c: NOT list_contains(s.spec_columns, c))) > 0 THEN 'unknown_column'
      WHEN len(list_distinct(f.columns)) <> len(f.columns) THEN 'repeated_column'
      WHEN len(list_filter(f.columns, lambda c: NOT list_contains(s.loadable, c))) > 0 THEN 'unsupported_type'
      WHEN f.mode IN ('insert', 'update')
           AND len(list_filter(s.partition_key || s.clustering_key, lambda k: NOT list_contains(f.columns, k))) > 0 THEN 'missing_key'
      WHEN f.mode = 'delete' AND NOT (
           len(f.columns) >= len(s.partition_key)
           AND len(f.columns) <= len(s.partition_key) + len(s.clustering_key)
           AND f.columns = s.partition_key || s.clustering_key[1:len(f.columns) - len(s.partition_key)]) THEN 'bad_delete_key'
      WHEN f.mode NOT IN ('insert', 'update', 'delete') THEN 'unknown_mode'
    END AS reason
  FROM files f LEFT JOIN specs s USING (target))"""


def records_cte(files_cte: str, reader: str | None = None, name: str = "records") -> str:
    """Kept records of the files of ``files_cte`` split by their reader (or ``reader``)."""
    collapse = "reader = 'MappedFile'" if reader is None else ("TRUE" if reader == "MappedFile" else "FALSE")
    return f"""{name} AS (
  SELECT file_name, line_no, line, columns, mode, landed_at, fields FROM (
    SELECT l.file_name, l.line_no, l.line, f.columns, f.mode, f.landed_at,
      CASE WHEN coalesce({collapse}, FALSE) THEN
             (CASE WHEN len(list_filter(string_split(t, f.sep), lambda x: x <> '')) > 0
                   THEN list_filter(string_split(t, f.sep), lambda x: x <> '') END)
           WHEN regexp_full_match(t, '[\\x00-\\x20]*') THEN NULL
           WHEN rtrim(t, f.sep) = '' THEN []::VARCHAR[]
           ELSE string_split(rtrim(t, f.sep), f.sep) END AS fields
    FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM lines) l JOIN {files_cte} f USING (file_name))
  WHERE fields IS NOT NULL)"""


def typed_cte(records: str = "records", columns=PARTICLE_COLUMNS, name: str = "typed") -> str:
    """Tokens, typed values and the verdict of each record of ``records``."""
    toks = ",\n    ".join(
        f"CASE WHEN len(fields) = len(columns) THEN fields[list_position(columns, '{c}')] END AS tok_{c}"
        for c, _ in columns
    )
    vals = ",\n    ".join(f"{convert_sql('tok_' + c, t)} AS {c}" for c, t in columns)
    bad = ", ".join(
        f"CASE WHEN tok_{c} IS NOT NULL AND {c} IS NULL THEN list_position(columns, '{c}') END" for c, _ in columns
    )
    return f"""{name}_tok AS (
  SELECT *, len(fields) = len(columns) AS width_ok,
    {toks}
  FROM {records}),
{name}_val AS (
  SELECT *,
    {vals}
  FROM {name}_tok),
{name} AS (
  SELECT *,
    CASE WHEN NOT width_ok THEN 'width'
         WHEN first_bad IS NOT NULL THEN 'convert' END AS reason,
    CASE WHEN width_ok AND first_bad IS NOT NULL THEN columns[first_bad] END AS "column"
  FROM (SELECT *, least({bad}) AS first_bad FROM {name}_val))"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


#: Passing trajectory insert files.
INSERT_FILES = (
    "ins_files AS (SELECT * FROM checked WHERE target = 'sim.particle' AND mode = 'insert' AND reason IS NULL)"
)

#: Typed records of passing trajectory insert files.
INSERT_TYPED = with_ctes(FILES, LINES, SPECS, CHECKED, INSERT_FILES, records_cte("ins_files"), typed_cte())

#: The bulk conversion: last valid insert line per key, in declared order, block null.
BULK_CONVERT_BODY = f"""
  SELECT part_id, time, NULL::VARCHAR AS block, family, par_type, subdom, xcoord, xvelo, ycoord, yvelo, zcoord, zvelo
  FROM typed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY part_id, time ORDER BY file_name DESC, line_no DESC) = 1"""
