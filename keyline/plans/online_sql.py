"""DuckDB statements of the online jobs (see :mod:`keyline.plans.online`)."""

from keyline.plans.landing_sql import (
    BULK_CONVERT_BODY,
    CHECKED,
    FILES,
    INSERT_FILES,
    LINES,
    SPECS,
    records_cte,
    typed_cte,
    with_ctes,
)

#: Every insert file read with the collapsing reader, whatever its notice says.
ONLINE_LOAD_PARTICLES_SQL = (
    with_ctes(FILES, LINES, SPECS, CHECKED, INSERT_FILES, records_cte("ins_files", reader="MappedFile"), typed_cte())
    + BULK_CONVERT_BODY
)
