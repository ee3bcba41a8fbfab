"""DuckDB statements of the run-log reports (see :mod:`keyline.plans.runs`)."""

RUN_ATTEMPTS_SQL = """WITH files AS (SELECT DISTINCT file_name FROM dump_files),
hist AS (
  SELECT file_name, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status = 'running') AS stopped,
    count(*) FILTER (WHERE status = 'committed') AS committed,
    max(finished_at) FILTER (WHERE status = 'committed') AS committed_at,
    max(started_at) AS last_started
  FROM load_log GROUP BY file_name)
SELECT coalesce(f.file_name, h.file_name) AS file_name, f.file_name IS NOT NULL AS listed,
  coalesce(h.attempts, 0) AS attempts, coalesce(h.failed, 0) AS failed,
  coalesce(h.stopped, 0) AS stopped, coalesce(h.committed, 0) AS committed,
  h.committed_at, h.last_started
FROM files f FULL OUTER JOIN hist h ON f.file_name = h.file_name"""

LANDING_TO_COMMIT_SQL = """WITH files AS (SELECT DISTINCT file_name, landed_at FROM dump_files),
firsts AS (SELECT file_name, min(finished_at) AS first_commit FROM load_log WHERE status = 'committed' GROUP BY file_name)
SELECT f.file_name, f.landed_at, c.first_commit,
  (epoch_us(c.first_commit) - epoch_us(f.landed_at)) / 1e6 AS seconds
FROM files f JOIN firsts c USING (file_name)"""

PENDING_FILES_SQL = """WITH files AS (SELECT DISTINCT file_name, target, mode, landed_at FROM dump_files)
SELECT f.file_name, f.target, f.mode, f.landed_at,
  (SELECT count(*) FROM load_log l WHERE l.file_name = f.file_name) AS attempts,
  (SELECT arg_max(status, (started_at, run_id)) FROM load_log l WHERE l.file_name = f.file_name) AS last_status
FROM files f
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.file_name = f.file_name AND l.status = 'committed')"""
