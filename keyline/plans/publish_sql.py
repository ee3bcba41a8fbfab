"""DuckDB statement of the published lines (see :mod:`keyline.plans.publish`)."""

from keyline.plans.landing_sql import INSERT_NAMES, INSERT_TYPED

_blanks = "||".join(f"chr({i})" for i in range(1, 33))
_fields = ", ".join(f"trim(tok_{c}, {_blanks})" for c in INSERT_NAMES)

PUBLISH_CLEAN_DUMPS_SQL = INSERT_TYPED + f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, concat_ws(',', {_fields}) AS line
FROM typed WHERE reason IS NULL"""
