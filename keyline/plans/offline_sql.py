"""DuckDB statements of the offline jobs (see :mod:`keyline.plans.offline`)."""

from keyline.plans.landing_sql import (
    BULK_CONVERT_BODY,
    CHECKED,
    FILES,
    INSERT_TYPED,
    LINES,
    PARTICLE_NAMES,
    SPECS,
    records_cte,
    typed_cte,
    with_ctes,
)

_cols = ", ".join(PARTICLE_NAMES)

BULK_CONVERT_PARTICLES_SQL = INSERT_TYPED + BULK_CONVERT_BODY

_bound = [c for c in PARTICLE_NAMES if c != "block"]
_merged = ",\n  ".join(
    f"CASE WHEN l.part_id IS NOT NULL THEN l.{c} ELSE e.{c} END AS {c}" if c != "block" else "e.block AS block"
    for c in PARTICLE_NAMES
)

BULK_CONVERT_INTO_EXISTING_SQL = (
    INSERT_TYPED
    + f""", bulk AS ({BULK_CONVERT_BODY})
SELECT {_merged}
FROM bulk l FULL OUTER JOIN particle_table e ON l.part_id = e.part_id AND l.time = e.time"""
)

_INFO_COLUMNS = [
    ("part_id", "bigint"),
    ("par_type", "int"),
    ("family", "int"),
    ("diameter", "float"),
    ("density", "float"),
    ("label", "text"),
]

LOAD_PARTICLE_INFO_SQL = (
    with_ctes(
        FILES,
        LINES,
        SPECS,
        CHECKED,
        "info AS (SELECT * FROM checked WHERE target = 'sim.particle_info' AND mode = 'insert' AND reason IS NULL)",
        records_cte("info"),
        typed_cte(columns=_INFO_COLUMNS),
    )
    + """SELECT part_id, par_type, family, diameter, density, label, NULL::TIMESTAMPTZ AS injected_at
FROM typed WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY file_name DESC, line_no DESC) = 1"""
)

WRITE_SORTED_TABLE_SQL = f"SELECT {_cols} FROM particle_table"

_numbers_present = " AND ".join(f"{c} IS NOT NULL" for c in PARTICLE_NAMES if c != "block")

RENDER_RELOAD_ROUNDTRIP_SQL = f"""SELECT part_id, time, coalesce(block, '') AS block,
  {", ".join(c for c in PARTICLE_NAMES if c not in ("part_id", "time", "block"))}
FROM particle_table
WHERE (block IS NULL OR NOT regexp_matches(block, '[,\\n\\r]')) AND {_numbers_present}"""
