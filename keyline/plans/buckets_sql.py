"""DuckDB statement of the table by bucket (see :mod:`keyline.plans.buckets`)."""

from keyline.plans.landing_sql import PARTICLE_NAMES
from keyline.plans.offline_sql import BULK_CONVERT_INTO_EXISTING_SQL

SPLIT_WIDE_PARTITIONS_SQL = f"""WITH loaded AS ({BULK_CONVERT_INTO_EXISTING_SQL})
SELECT part_id, CAST((row_number() OVER (PARTITION BY part_id ORDER BY time) - 1) // 1000 AS INTEGER) AS bucket,
  {", ".join(PARTICLE_NAMES[1:])}
FROM loaded"""
