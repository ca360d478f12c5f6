"""Parse untyped single-row insert requests from JSON payloads into their target table's schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.parsing import canonicalize_text, matches_type_pattern
from ledgerhound.schema import NOW, STORED_TABLES, Field, Table

UNKNOWN_TABLE = "unknown_table"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
UNKNOWN_PARENT = "unknown_parent"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FIELD_NAMES = sorted({field.name for table in STORED_TABLES for field in table.fields})

# Matches the JSON up to the next number of 500 or more characters, skipping strings and shorter numbers.
_LONG_NUMBER_SCAN_PATTERN = (
    r"""(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{0})[\d-][\d.eE+-]*+)*+)({0})"""
)
_LONG_NUMBER_PATTERN = r"(?=[\d.eE+-]{{500}})-?(?:0|[1-9]\d*+){0}(?=[ \t\r\n]*+[,\]}}])"


def parse_requests(requests: DataFrame, run_time: datetime) -> DataFrame:
    """Parse each payload into ``cells``, with one ``column_name, origin, value`` struct per target table column.

    ``origin`` is ``given``, ``null``, ``unreadable``, ``default`` or ``omitted``. Defaults apply to omitted
    columns, never to explicit nulls. ``value`` is the canonical string form. ``cells`` is null if the target
    table is unknown or the payload is not a JSON object.

    Also adds ``fault``, which is null if parsing succeeded, and the typed row as a struct named after its
    table. Once persisted, one table's requests can be read without reading those for the other tables.
    """
    table_cases = " ".join(
        f"WHEN '{table.name}' THEN array({', '.join(_build_raw_cell_sql(field, run_time) for field in table.fields)})"
        for table in STORED_TABLES
    )
    # Unlike strings, variants distinguish 1.5 from "1.5", and an explicit null from an omitted field.
    variants = F.from_json("json", _build_struct_ddl("variant"), _STRICT_JSON_OPTIONS)
    parsed = requests.withColumn("json", _normalize_long_numbers())
    parsed = parsed.withColumns(
        {"texts": _parse_fields_as_strings(), "variants": variants}
    )
    cells = F.transform(F.expr(f"CASE target_table {table_cases} END"), _parse_cell)
    parsed = parsed.select(
        *requests.columns, F.when(F.isnotnull("texts"), cells).alias("cells")
    )
    return parsed.withColumns(
        {
            "fault": _get_parse_error(),
            **{table.name: _build_typed_row(table) for table in STORED_TABLES},
        }
    )


def extract_typed_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Return ``request_id`` and the typed columns of the requests for ``table``. Unparseable values are null."""
    requests = parsed.where(
        (F.col("target_table") == table.name) & ~F.col("fault").eqNullSafe(MALFORMED)
    )
    return requests.select("request_id", f"{table.name}.*")


def explode_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per parsed request and schema column, with the value and its origin."""
    return parsed.select("request_id", "target_table", F.inline("cells"))


def conform_to_schema(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Cast already typed rows to the table's schema, filling missing columns with their defaults."""

    def get_column_or_default(field: Field) -> Column:
        return (
            F.col(field.name)
            if field.name in df.columns
            else F.lit(_format_default(field, run_time))
        )

    return df.select(
        *(
            get_column_or_default(field).cast(field.type).alias(field.name)
            for field in table.fields
        )
    )


def _get_parse_error() -> Column:
    is_known_table = F.col("target_table").isin([table.name for table in STORED_TABLES])
    return (
        F.when(~F.coalesce(is_known_table, F.lit(False)), UNKNOWN_TABLE)
        .when(F.isnull("cells"), MALFORMED)
        .when(F.array_contains("cells.origin", "unreadable"), BAD_VALUE)
    )


def _build_typed_row(table: Table) -> Column:
    cast_exprs = [
        f"CAST(cells[{i}].value AS {field.type}) AS `{field.name}`"
        for i, field in enumerate(table.fields)
    ]
    return F.expr(
        f"if(target_table = '{table.name}' AND cells IS NOT NULL, struct({', '.join(cast_exprs)}), NULL)"
    )


def _build_struct_ddl(type_name: str, *extra_fields: str) -> str:
    return f"struct<{', '.join(f'`{name}`: {type_name}' for name in (*_FIELD_NAMES, *extra_fields))}>"


def _normalize_long_numbers() -> Column:
    """Return an equivalent payload whose numbers all fit within the JSON parser's length limit.

    Long integers are quoted, since they are read as digit strings anyway. Other long numbers count as
    unreadable, so they are replaced with ``0.5``, which does too.
    """
    normalized = payload = F.col("payload")
    for fraction, replacement in (
        ("", '$1"$2"'),
        (r"(?:\.\d++)?+(?:[eE][+-]?\d++)?+", "$1 0.5"),
    ):
        normalized = F.regexp_replace(
            normalized,
            _LONG_NUMBER_SCAN_PATTERN.format(_LONG_NUMBER_PATTERN.format(fraction)),
            replacement,
        )
    return F.when(F.octet_length(payload) > 500, normalized).otherwise(payload)


def _parse_fields_as_strings() -> Column:
    """Parse the payload's schema fields as strings, or return null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the payload is
    parsed as the first element of an array whose second element is a checksum sentinel that it can't forge.
    """
    checksum = F.md5("payload")
    wrapped_json = F.concat(
        F.lit("["), "json", F.lit(',{"_seal":"'), checksum, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json,
        f"array<{_build_struct_ddl('string', '_seal')}>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.transform(
        F.array(elements),
        lambda pair: F.when(F.get(pair, 1)["_seal"] == checksum, pair[0]),
    )
    return validated[0]


def _format_default(field: Field, run_time: datetime) -> str | None:
    return f"{run_time:%Y-%m-%d %H:%M:%S.%f}" if field.default == NOW else field.default


def _build_raw_cell_sql(field: Field, run_time: datetime) -> str:
    default = _format_default(field, run_time)
    default_sql = "string(NULL)" if default is None else f"'{default}'"
    return (
        f"struct('{field.name}' AS name, '{field.type}' AS type, {default_sql} AS fallback, "
        f"texts.`{field.name}` AS text, schema_of_variant(variants.`{field.name}`) AS json_type)"
    )


def _parse_cell(cell: Column) -> Column:
    text, json_type = cell["text"], cell["json_type"]
    parsed_value = F.when(
        (json_type == "STRING") | matches_type_pattern(text, "int"),
        canonicalize_text(text, cell["type"]),
    )
    is_omitted = text.isNull() & json_type.isNull()
    origin = (
        F.when(is_omitted, F.nvl2(cell["fallback"], F.lit("default"), F.lit("omitted")))
        .when(text.isNull(), "null")
        .otherwise(F.nvl2(parsed_value, F.lit("given"), F.lit("unreadable")))
    )
    value = F.when(is_omitted, cell["fallback"]).otherwise(parsed_value)
    return F.struct(
        cell["name"].alias("column_name"), origin.alias("origin"), value.alias("value")
    )
