"""Load CSV exports permissively: parse valid lines into typed rows and quarantine the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if

from tillbook.operators.frames import union_all
from tillbook.session import run_in_parallel
from tillbook.sources.csv_format import is_malformed, parse_lines, quarantine_rows
from tillbook.sources.exports import Export, read_lines
from tillbook.sources.schemas import RAW_TABLES, TableSpec
from tillbook.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_lines"


def accepted_table(spec: TableSpec) -> str:
    """Return the name of the table that stores the valid rows from every export."""
    return f"accepted_{spec.entity}"


def load_with_quarantine(exports: Sequence[Export], warehouse: Warehouse) -> DataFrame:
    """Load the exports' valid rows into the accepted tables and quarantine malformed lines.

    All tables are partitioned by export date, and only the partitions for these exports are
    overwritten. Returns the full quarantine table.
    """
    export_dates = [export.export_date for export in exports]

    def load_table(spec: TableSpec) -> DataFrame:
        paths = [path for export in exports for path in export.paths(spec)]
        parsed = parse_lines(read_lines(warehouse.spark, paths), spec)
        observation = Observation()
        observed = parsed.observe(
            observation, count_if(is_malformed()).alias("bad_lines")
        )
        valid_rows = observed.filter(~is_malformed()).select(
            *spec.columns, "export_date"
        )
        warehouse.table(accepted_table(spec)).replace_partitions(
            valid_rows, "export_date", export_dates
        )
        # Avoid rescanning the files when the table has no malformed lines.
        return quarantine_rows(
            parsed if observation.get["bad_lines"] else parsed.limit(0), spec
        )

    malformed_lines = union_all(
        run_in_parallel(warehouse.spark, load_table, RAW_TABLES)
    )
    quarantine = warehouse.table(QUARANTINE_TABLE)
    quarantine.replace_partitions(malformed_lines, "export_date", export_dates)
    return quarantine.read()
