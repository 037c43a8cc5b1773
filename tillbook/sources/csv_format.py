"""Parse CSV export lines into typed rows and report why a line is malformed.

Fields are positional and comma-separated. A field either has no double quotes or is fully quoted
with inner quotes doubled. Nothing is trimmed, a backslash is an ordinary character, and an empty
field is null. Spark's CSV reader would silently repair invalid quoting and round extra decimal
places, so parsing is implemented with SQL expressions over the raw line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from tillbook.functions.money import MONEY
from tillbook.sources.schemas import DATE, INTEGER, TEXT, TableSpec

ORIGIN_COLUMNS = ("export_date", "file_name", "line_no")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_TEXT = '[^",]*+'
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_VALID_LINE_PATTERN = rf'\A(?:"{_QUOTED_TEXT}",|{_UNQUOTED_TEXT},)*+\z'
_FIELD_PATTERN = f'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'

# Split a line into fields and strip their outer quotes; null if the quoting is invalid.
_SPLIT_FIELDS_SQL = f"""
    CASE
        WHEN NOT contains(line, '"') THEN split(line, ',')
        WHEN line || ',' RLIKE r'{_VALID_LINE_PATTERN}'
            THEN regexp_extract_all(line || ',', r'{_FIELD_PATTERN}')
    END
"""

# The only accepted format for each data type.
_TYPE_PATTERNS = {
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    INTEGER: r"\A-?[0-9]{1,18}\z",
    MONEY: r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z",
}


def is_malformed() -> Column:
    """Return whether a row from :func:`parse_lines` has a parse error."""
    return col("fault").isNotNull()


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's typed columns to each line, and its first error, if any, as ``fault``.

    Headers and empty lines are skipped.
    """
    fields = {
        name: f"get(fields, {position})" for position, name in enumerate(spec.columns)
    }
    casts = [
        f"{_cast_field_sql(fields[name], dtype)} AS {name}"
        for name, dtype in spec.columns.items()
    ]
    error_cases = [
        _error_case_sql("fields IS NULL", "quoting"),
        _error_case_sql(f"size(fields) != {len(fields)}", "field_count"),
        *(
            _error_case_sql(f"{fields[name]} = ''", "required", name)
            for name in spec.required
        ),
        *(
            _error_case_sql(f"{fields[name]} != '' AND {name} IS NULL", "type", name)
            for name, dtype in spec.columns.items()
            if dtype != TEXT
        ),
    ]
    return (
        lines.filter("line_no > 1 AND line != ''")
        # Use a generator so the split is not inlined into every downstream filter predicate.
        .selectExpr("*", f"explode(array({_SPLIT_FIELDS_SQL})) AS fields")
        .selectExpr("*", *casts)
        .selectExpr("* EXCEPT (fields)", f"CASE {' '.join(error_cases)} END AS fault")
    )


def quarantine_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw malformed lines with their source location and error details."""
    table_name = lit(spec.name).alias("table_name")
    return parsed.filter(is_malformed()).select(
        *ORIGIN_COLUMNS, table_name, "line", "fault.*"
    )


def _cast_field_sql(field: str, dtype: DataType) -> str:
    """Build SQL that casts a field to ``dtype``, yielding null if it is empty or invalid."""
    if dtype == TEXT:
        return f"""if({field} = '', NULL, replace({field}, '""', '"'))"""
    return f"if({field} RLIKE r'{_TYPE_PATTERNS[dtype]}', try_cast({field} AS {dtype.simpleString()}), NULL)"


def _error_case_sql(condition: str, reason: str, column: str | None = None) -> str:
    column_name = f"'{column}'" if column else "CAST(NULL AS STRING)"
    return f"WHEN {condition} THEN struct('{reason}' AS reason, {column_name} AS column_name)"
