"""DuckDB statements of the particle table reads (see :mod:`keyline.plans.table_reads`)."""

from keyline.plans.landing_sql import PARTICLE_NAMES

_cols = ", ".join(PARTICLE_NAMES)

LATEST_PARTICLE_STATE_SQL = f"""SELECT {_cols} FROM particle_table
QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY time DESC) = 1"""

PARTITION_SIZES_SQL = """SELECT part_id, count(*) AS n_rows,
  min(time) FILTER (WHERE NOT isnan(time)) AS min_time,
  max(time) FILTER (WHERE NOT isnan(time)) AS max_time
FROM particle_table GROUP BY part_id"""

LARGEST_PARTITIONS_SQL = """SELECT CAST(rank AS INTEGER) AS rank, part_id, n_rows, n_rows / total AS share FROM (
  SELECT part_id, count(*) AS n_rows,
    row_number() OVER (ORDER BY count(*) DESC, part_id) AS rank,
    sum(count(*)) OVER () AS total
  FROM particle_table GROUP BY part_id)
WHERE rank <= 10"""

TIME_SLICE_SNAPSHOT_SQL = f"SELECT {_cols} FROM particle_table WHERE time = 0.5"

PARTITION_RANGE_READ_SQL = f"""SELECT {_cols} FROM particle_table
WHERE part_id = 17587891077137 AND time >= 0.25 AND time < 0.5 ORDER BY time"""
