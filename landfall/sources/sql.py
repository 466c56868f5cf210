"""DuckDB SQL equivalents of the lookup file readers."""

from landfall.sources.lookup_files import LINE_TABLES

_IS_INTEGER_SQL = "regexp_full_match({0}, '-?[0-9]+')"
_IS_NUMERIC_SQL = r"regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?')"
_IS_DATE_SQL = (
    "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {0} >= '0001'"
)

_CAST_TEMPLATES = {
    "string": "{0}",
    "int": f"CASE WHEN {_IS_INTEGER_SQL} THEN TRY_CAST({{0}} AS INTEGER) END",
    "bigint": f"CASE WHEN {_IS_INTEGER_SQL} THEN TRY_CAST({{0}} AS BIGINT) END",
    "double": f"CASE WHEN {_IS_NUMERIC_SQL} THEN TRY_CAST({{0}} AS DOUBLE) END",
    "date": f"CASE WHEN {_IS_DATE_SQL} THEN TRY_CAST({{0}} AS DATE) END",
}


def build_split_lines_sql(table: str) -> str:
    layout = LINE_TABLES[table]
    separator = layout.separator
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}]*)'
    return f"""(
    SELECT *, fields[1] IS NOT DISTINCT FROM '{layout.first_heading}' AS is_header FROM (
        SELECT line_no, CASE WHEN regexp_full_match(line_text, '{field_pattern}({separator}{field_pattern})*') THEN
            [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
             FOR f IN regexp_extract_all(line_text || '{separator}', '{field_pattern}{separator}', 1)]
            END AS fields
        FROM {table} WHERE line_text <> ''))"""


def _build_typed_lines_sql(table: str) -> str:
    schema = LINE_TABLES[table].schema
    raw_exprs = [f"fields[{i}]" for i in range(1, len(schema) + 1)]
    typed_exprs = [
        _CAST_TEMPLATES[f.dataType.simpleString()].format(raw)
        for f, raw in zip(schema, raw_exprs)
    ]
    select_list = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(typed_exprs, schema.names)
    )
    any_cast_failed = " OR ".join(
        f"({raw} IS NOT NULL AND ({typed}) IS NULL)"
        for raw, typed in zip(raw_exprs, typed_exprs)
    )
    return f"""
    SELECT line_no, {select_list},
        fields IS NULL OR len(fields) <> {len(schema)} OR {any_cast_failed} AS malformed
    FROM {build_split_lines_sql(table)} WHERE NOT is_header"""


def _build_type_inference_sql(table: str) -> str:
    when_clauses = " ".join(
        f"WHEN count({_CAST_TEMPLATES[type_name].format('v')}) = count(v) THEN '{type_name}'"
        for type_name in ("int", "bigint", "double", "date")
    )
    return f"""(
    WITH lines AS {build_split_lines_sql(table)},
    header AS (
        SELECT unnest(fields) AS field_name, generate_subscripts(fields, 1) AS field_no
        FROM (SELECT fields FROM lines WHERE is_header ORDER BY line_no LIMIT 1)),
    cells AS (
        SELECT unnest(fields) AS v, generate_subscripts(fields, 1) AS field_no
        FROM lines WHERE NOT is_header)
    SELECT '{table}' AS table_name, CAST(field_no AS INTEGER) AS field_no, field_name,
        CASE WHEN count(v) = 0 THEN 'string' {when_clauses} ELSE 'string' END AS inferred_type,
        count(v) AS filled_values, count(v) FILTER ({_IS_NUMERIC_SQL.format('v')}) AS numeric_values
    FROM header LEFT JOIN cells USING (field_no) GROUP BY field_no, field_name)"""


TYPED_AIRPORT_LINES = _build_typed_lines_sql("airport_lines")
TYPED_DEMOGRAPHIC_LINES = _build_typed_lines_sql("demographic_lines")
TYPED_TEMPERATURE_LINES = _build_typed_lines_sql("temperature_lines")

INFERRED_COLUMN_TYPES = " UNION ALL ".join(
    f"SELECT * FROM {_build_type_inference_sql(table)}" for table in LINE_TABLES
)
