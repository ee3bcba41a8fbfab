"""DuckDB statements of the derived tables (see :mod:`keyline.plans.derived`)."""

from keyline.plans.incremental_sql import REPLAY_MANIFEST_SQL
from keyline.plans.landing_sql import PARTICLE_NAMES
from keyline.plans.offline_sql import LOAD_PARTICLE_INFO_SQL

_VALUES = [c for c in PARTICLE_NAMES if c not in ("part_id", "time")]
_differs = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _VALUES)

MANIFEST_CHANGE_FEED_SQL = f"""WITH new AS ({REPLAY_MANIFEST_SQL}),
both_sides AS (
  SELECT coalesce(n.part_id, o.part_id) AS part_id, coalesce(n.time, o.time) AS time,
    o.part_id IS NULL AS added, n.part_id IS NULL AS removed,
    list_filter([{_differs}], lambda c: c IS NOT NULL) AS differs, {", ".join(f"n.{c}" for c in _VALUES)}
  FROM new n FULL OUTER JOIN particle_table o ON n.part_id = o.part_id AND n.time = o.time)
SELECT part_id, time, CASE WHEN added THEN 'insert' WHEN removed THEN 'delete' ELSE 'update' END AS change,
  CASE WHEN NOT added AND NOT removed THEN differs END AS changed, {", ".join(_VALUES)}
FROM both_sides WHERE added OR removed OR len(differs) > 0"""

PARTICLES_BY_SUBDOMAIN_SQL = f"""WITH info AS ({LOAD_PARTICLE_INFO_SQL})
SELECT p.subdom, p.time, p.part_id, p.xcoord, p.xvelo, p.ycoord, p.yvelo, p.zcoord, p.zvelo, i.diameter, i.density, i.label
FROM particle_table p LEFT JOIN info i ON i.part_id = p.part_id WHERE p.subdom IS NOT NULL"""

_interpolated = ", ".join(
    f"CASE WHEN a.time = p.time THEN a.{c} ELSE a.{c} + (b.{c} - a.{c}) * (p.time - a.time) / (b.time - a.time) END AS {c}"
    for c in ("xcoord", "ycoord", "zcoord")
)

RESAMPLE_TRAJECTORIES_SQL = f"""WITH samples AS (
  SELECT part_id, time, xcoord, ycoord, zcoord FROM particle_table
  WHERE isfinite(time) AND isfinite(xcoord) AND isfinite(ycoord) AND isfinite(zcoord)),
span AS (SELECT part_id, min(time) AS low, max(time) AS high FROM samples GROUP BY part_id),
points AS (
  SELECT part_id, k, time FROM span
  JOIN (SELECT CAST(range AS INTEGER) AS k, CAST(range AS DOUBLE) / 100 AS time FROM range(201)) ON time BETWEEN low AND high)
SELECT p.part_id, p.k, p.time, {_interpolated}, b.time - a.time AS gap
FROM points p ASOF JOIN samples a ON a.part_id = p.part_id AND p.time >= a.time
ASOF JOIN samples b ON b.part_id = p.part_id AND p.time <= b.time"""

_known = " AND ".join(f"{c} > 0 AND isfinite({c})" for c in ("diameter", "density"))
_cells = {f"i{c}": f"{c}coord * 128" for c in "xyz"}

CONCENTRATION_FIELD_SQL = f"""WITH points AS ({RESAMPLE_TRAJECTORIES_SQL}), info AS ({LOAD_PARTICLE_INFO_SQL}),
weights AS (SELECT part_id, pi() / 6 * diameter::DOUBLE ** 3 * density::DOUBLE AS mass FROM info WHERE {_known})
SELECT k, {", ".join(f"CAST(floor({x}) AS BIGINT) AS {i}" for i, x in _cells.items())},
  count(*) AS n, count(mass) AS n_weighed, coalesce(sum(mass), 0) AS mass
FROM points LEFT JOIN weights USING (part_id)
WHERE {" AND ".join(f"{x} >= -9223372036854775808.0 AND {x} < 9223372036854775808.0" for x in _cells.values())}
GROUP BY ALL"""
