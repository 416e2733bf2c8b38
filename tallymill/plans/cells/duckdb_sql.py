"""DuckDB reference SQL for the cell queries, over views named after the input tables."""

_FAMILIES = [
    "city",
    "provcode",
    "provname",
    "regcode",
    "regname",
    "postcode",
    "salekey",
    "ip",
]

LOADED_CELLS = f"""
    WITH good AS (
        SELECT file_name, line_no, string_split(line, ',') AS fields FROM flat_lines
        WHERE folder = 'geo' AND fields[1] <> '' AND len(fields) BETWEEN 2 AND 9
    )
    SELECT fields[1] AS row_key, {_FAMILIES}[n - 1] AS family, '' AS qualifier, fields[n] AS value
    FROM (SELECT *, unnest(generate_series(2, len(fields))) AS n FROM good)
    QUALIFY row_number() OVER (PARTITION BY row_key, n ORDER BY file_name DESC, line_no DESC) = 1
"""

CURRENT_CELLS = f"""
    SELECT * FROM (SELECT *, NULL::BIGINT AS version FROM ({LOADED_CELLS}) UNION ALL FROM cell_puts)
    QUALIFY row_number() OVER (
        PARTITION BY row_key, family, qualifier ORDER BY version DESC NULLS LAST, value DESC
    ) = 1
"""

SINGLE_ROW_CELLS = f"SELECT * FROM ({CURRENT_CELLS}) WHERE row_key = '9'"

_FAMILY_COLUMNS = ", ".join(
    f"any_value(value) FILTER (family = '{name}' AND qualifier = '') AS {name}"
    for name in _FAMILIES
)

PIVOTED_ROWS = (
    f"SELECT row_key, {_FAMILY_COLUMNS} FROM ({CURRENT_CELLS}) GROUP BY row_key"
)

ROWS_FILTERED_BY_CITY = (
    f"SELECT * FROM ({PIVOTED_ROWS}) WHERE city IS NULL OR city = 'Vestomir'"
)

RESULTS_BEFORE_AND_AFTER_PUTS = f"""
    WITH cells AS (
        SELECT 'loaded' AS phase, *, NULL::BIGINT AS version FROM ({LOADED_CELLS})
        UNION ALL SELECT 'updated', * FROM ({CURRENT_CELLS})
    ), elsewhere AS (
        FROM cells WHERE family = 'city' AND qualifier = '' AND value <> 'Vestomir'
    )
    SELECT phase, 'get' AS request, * EXCLUDE (phase) FROM cells WHERE row_key = '9'
    UNION ALL
    SELECT phase, 'scan', * EXCLUDE (phase) FROM cells ANTI JOIN elsewhere USING (phase, row_key)
"""
