"""DuckDB statements of the incremental jobs (see :mod:`keyline.plans.incremental`)."""

from keyline.plans.landing_sql import (
    BULK_CONVERT_BODY,
    CHECKED,
    FILES,
    INSERT_NAMES,
    LINES,
    PARTICLE_NAMES,
    SPECS,
    records_cte,
    typed_cte,
    with_ctes,
)

_cols = ", ".join(PARTICLE_NAMES)
_VALUES = [c for c in PARTICLE_NAMES if c not in ("part_id", "time")]


def _typed(where: str) -> str:
    return with_ctes(
        FILES,
        LINES,
        SPECS,
        CHECKED,
        f"chosen AS (SELECT * FROM checked WHERE target = 'sim.particle' AND reason IS NULL AND ({where}))",
        records_cte("chosen"),
        typed_cte(),
    )


_update_cols = ",\n  ".join(
    f"CASE WHEN w.part_id IS NOT NULL AND list_contains(w.columns, '{c}') THEN w.{c} ELSE e.{c} END AS {c}"
    for c in _VALUES
)

APPLY_UPDATE_FILES_SQL = (
    _typed("mode = 'update'")
    + f""", win AS (
  SELECT * FROM typed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY part_id, time ORDER BY file_name DESC, line_no DESC) = 1)
SELECT coalesce(w.part_id, e.part_id) AS part_id, coalesce(w.time, e.time) AS time,
  {_update_cols}
FROM particle_table e FULL OUTER JOIN win w ON e.part_id = w.part_id AND e.time = w.time"""
)

APPLY_DELETE_FILES_SQL = (
    _typed("mode = 'delete'")
    + f""", del AS (SELECT * FROM typed WHERE reason IS NULL)
SELECT {_cols} FROM particle_table e
WHERE NOT EXISTS (SELECT 1 FROM del d WHERE d.part_id = e.part_id AND NOT list_contains(d.columns, 'time'))
  AND NOT EXISTS (SELECT 1 FROM del d WHERE d.part_id = e.part_id AND list_contains(d.columns, 'time') AND d.time = e.time)"""
)

_last_writes = ",\n    ".join(
    f"max(seq) FILTER (WHERE list_contains(columns, '{c}')) AS s_{c}, "
    f"arg_max_null({c}, seq) FILTER (WHERE list_contains(columns, '{c}')) AS v_{c}, "
    f"max(landed_at) FILTER (WHERE list_contains(columns, '{c}')) AS t_{c}"
    for c in _VALUES
)
_final_cols = ",\n  ".join(
    f"CASE WHEN s_{c} IS NOT NULL AND s_{c} > d THEN v_{c} WHEN d = 0 AND present THEN e_{c} END AS {c}"
    for c in _VALUES
)
_stored = ", ".join(f"e.{c} AS e_{c}" for c in _VALUES)


def _replay(where: str, more: str = "") -> str:
    return (
        _typed(where)
        + f""", ev AS (SELECT *, row_number() OVER (ORDER BY landed_at, file_name, line_no) AS seq FROM typed WHERE reason IS NULL),
wagg AS (
  SELECT part_id, time, max(seq) AS w,
    {_last_writes}
  FROM ev WHERE mode <> 'delete' GROUP BY part_id, time),
rowdel AS (SELECT part_id, time, max(seq) AS rd FROM ev WHERE mode = 'delete' AND list_contains(columns, 'time') GROUP BY part_id, time),
partdel AS (SELECT part_id, max(seq) AS pd FROM ev WHERE mode = 'delete' AND NOT list_contains(columns, 'time') GROUP BY part_id),
keys AS (SELECT part_id, time FROM particle_table UNION SELECT part_id, time FROM wagg),
st AS (
  SELECT k.part_id AS k_part_id, k.time AS k_time, greatest(coalesce(r.rd, 0), coalesce(p.pd, 0)) AS d, w.*,
    e.part_id IS NOT NULL AS present, {_stored}
  FROM keys k
  LEFT JOIN wagg w ON w.part_id = k.part_id AND w.time = k.time
  LEFT JOIN rowdel r ON r.part_id = k.part_id AND r.time = k.time
  LEFT JOIN partdel p ON p.part_id = k.part_id
  LEFT JOIN particle_table e ON e.part_id = k.part_id AND e.time = k.time)
SELECT k_part_id AS part_id, k_time AS time,
  {_final_cols}{more}
FROM st
WHERE (w IS NOT NULL AND w > d) OR (present AND d = 0)"""
    )


REPLAY_MANIFEST_SQL = _replay("TRUE")

_write_times = ", ".join(f"CASE WHEN s_{c} > d THEN t_{c} END" for c in _VALUES)
MERGE_ON_READ_TABLE_SQL = _replay("TRUE", f", [{_write_times}] AS write_times")

RESTART_AFTER_STOP_SQL = _replay(
    "NOT EXISTS (SELECT 1 FROM load_log l WHERE l.file_name = checked.file_name AND l.status = 'committed')"
)

_diff = " + ".join(f"CAST(b.{c} IS DISTINCT FROM e.{c} AS INTEGER)" for c in INSERT_NAMES)

VERIFY_LOADED_TABLE_SQL = (
    _typed(
        "mode = 'insert' AND file_name IN (SELECT file_name FROM load_log WHERE status = 'committed')"
    )
    + f""", bulk AS ({BULK_CONVERT_BODY})
SELECT part_id, time, issue, n_diff FROM (
  SELECT b.part_id, b.time,
    CASE WHEN e.part_id IS NULL THEN 'missing' ELSE 'changed' END AS issue,
    CAST(CASE WHEN e.part_id IS NULL THEN 0 ELSE {_diff} END AS INTEGER) AS n_diff
  FROM bulk b LEFT JOIN particle_table e ON e.part_id = b.part_id AND e.time = b.time)
WHERE issue = 'missing' OR n_diff > 0"""
)
