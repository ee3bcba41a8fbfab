"""DuckDB statements of the trajectory quality jobs (see :mod:`keyline.plans.quality`)."""

from keyline.plans.landing_sql import (
    BULK_CONVERT_BODY,
    CHECKED,
    FILES,
    INSERT_NAMES,
    INSERT_TYPED,
    LINES,
    SPECS,
    records_cte,
    typed_cte,
    with_ctes,
)

_ins = ", ".join(INSERT_NAMES)
_tok = ", ".join(f"tok_{c} AS {c}" for c in INSERT_NAMES)

BIND_COLUMNS_SQL = INSERT_TYPED + f"SELECT file_name, line_no, {_tok} FROM typed WHERE width_ok"

CONVERT_TYPES_SQL = INSERT_TYPED + f"SELECT file_name, line_no, {_ins} FROM typed WHERE width_ok"

_ANY_MODE_TYPED = with_ctes(
    FILES,
    LINES,
    SPECS,
    CHECKED,
    "traj AS (SELECT * FROM checked WHERE target = 'sim.particle' AND reason IS NULL)",
    records_cte("traj"),
    typed_cte(),
)

VALIDATE_ROWS_SQL = _ANY_MODE_TYPED + 'SELECT file_name, line_no, line, reason, "column" FROM typed WHERE reason IS NOT NULL'

REJECT_REASON_SUMMARY_SQL = (
    "SELECT file_name, reason, \"column\", count(*) AS n_lines, min(line_no) AS first_line, "
    "arg_min(line, line_no) AS example FROM ("
    + VALIDATE_ROWS_SQL
    + ') GROUP BY file_name, reason, "column"'
)

_bad_union = "\nUNION ALL ".join(
    f"SELECT file_name, line_no, '{c}' AS column_name, tok_{c} AS token FROM typed "
    f"WHERE width_ok AND tok_{c} IS NOT NULL AND {c} IS NULL"
    for c in INSERT_NAMES
)

BAD_TOKEN_COUNTS_SQL = (
    INSERT_TYPED
    + f"""SELECT column_name, token, count(DISTINCT (file_name, line_no)) AS n, count(DISTINCT file_name) AS n_files
FROM ({_bad_union}) GROUP BY column_name, token"""
)

_values = ", ".join(c for c in INSERT_NAMES if c not in ("part_id", "time"))

UPSERT_BY_KEY_SQL = (
    INSERT_TYPED
    + f"""SELECT part_id, time, {_values}, file_name AS src_file, line_no AS src_line,
  count(*) OVER (PARTITION BY part_id, time) AS n_lines
FROM typed WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY part_id, time ORDER BY file_name DESC, line_no DESC) = 1"""
)

DUPLICATE_KEYS_SQL = (
    INSERT_TYPED
    + f"""SELECT part_id, time, count(*) AS n_lines,
  count(DISTINCT ({_values})) AS n_versions,
  count(DISTINCT file_name) AS n_files,
  arg_max(file_name, (file_name, line_no)) AS win_file,
  arg_max(line_no, (file_name, line_no)) AS win_line
FROM typed WHERE reason IS NULL
GROUP BY part_id, time HAVING count(*) > 1"""
)

LOAD_METRICS_SQL = (
    INSERT_TYPED
    + f""", bulk AS ({BULK_CONVERT_BODY})
SELECT
  (SELECT count(*) FROM checked WHERE target = 'sim.particle' AND mode = 'insert' AND reason IS NULL) AS files_read,
  (SELECT count(*) FROM checked WHERE target = 'sim.particle' AND mode = 'insert' AND reason IS NOT NULL) AS files_refused,
  (SELECT count(*) FROM typed) AS rows_read,
  (SELECT count(*) FROM typed WHERE reason IS NULL) AS rows_valid,
  (SELECT count(*) FROM typed WHERE reason IS NOT NULL) AS rows_rejected,
  (SELECT count(*) FROM bulk) AS distinct_keys"""
)

LOAD_RUN_SUMMARY_SQL = (
    with_ctes(
        FILES,
        LINES,
        SPECS,
        CHECKED,
        records_cte("checked"),
        "traj AS (SELECT r.* FROM records r JOIN checked c USING (file_name) WHERE c.target = 'sim.particle' AND c.reason IS NULL)",
        typed_cte("traj", name="pt"),
        "info AS (SELECT r.* FROM records r JOIN checked c USING (file_name) WHERE c.target = 'sim.particle_info' AND c.reason IS NULL)",
        typed_cte(
            "info",
            columns=[("part_id", "bigint"), ("par_type", "int"), ("family", "int"), ("diameter", "float"),
                     ("density", "float"), ("label", "text")],
            name="it",
        ),
        """counts AS (
  SELECT file_name, count(*) AS rows_read, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected,
    count(DISTINCT CASE WHEN reason IS NULL THEN (CASE WHEN list_contains(columns, 'part_id') THEN part_id END,
                                                  CASE WHEN list_contains(columns, 'time') THEN time END) END) AS distinct_keys
  FROM pt GROUP BY file_name
  UNION ALL
  SELECT file_name, count(*), count(*) FILTER (WHERE reason IS NOT NULL),
    count(DISTINCT CASE WHEN reason IS NULL THEN part_id END)
  FROM it GROUP BY file_name
  UNION ALL
  SELECT r.file_name, count(*), count(*), 0 FROM records r JOIN checked c USING (file_name)
  WHERE c.reason IS NOT NULL GROUP BY r.file_name)""",
    )
    + """SELECT c.file_name, c.target, c.mode, c.reason IS NOT NULL AS refused,
  coalesce(n.rows_read, 0) AS rows_read, coalesce(n.rows_read - n.rows_rejected, 0) AS rows_valid,
  coalesce(n.rows_rejected, 0) AS rows_rejected, coalesce(n.distinct_keys, 0) AS distinct_keys
FROM checked c LEFT JOIN counts n USING (file_name)"""
)

LOAD_THROUGHPUT_SQL = f"""WITH counts AS ({LOAD_RUN_SUMMARY_SQL}),
runs AS (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds FROM load_log WHERE status = 'committed')
SELECT r.run_id, r.file_name, c.rows_read, c.rows_valid, c.rows_rejected, r.seconds,
  CASE WHEN seconds > 0 THEN rows_read / seconds END AS read_per_s,
  CASE WHEN seconds > 0 THEN rows_valid / seconds END AS valid_per_s,
  CASE WHEN seconds > 0 THEN rows_rejected / seconds END AS rejected_per_s
FROM runs r LEFT JOIN counts c USING (file_name)"""
