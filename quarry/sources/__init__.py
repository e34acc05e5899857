"""Sources, sinks and catalog tables."""

from quarry.sources.catalog import (
    append_to_table,
    create_database,
    create_table_at,
    drop_table,
    publish_folder,
    schema_matches,
)
from quarry.sources.sinks import write_parquet, write_single_csv
from quarry.sources.tables import (
    inline_dimension,
    read_csv_typed,
    read_lines,
    read_table,
    read_table_stream,
    stream_path,
    table_path,
)

__all__ = [
    "append_to_table",
    "create_database",
    "create_table_at",
    "drop_table",
    "inline_dimension",
    "publish_folder",
    "read_csv_typed",
    "read_lines",
    "read_table",
    "read_table_stream",
    "schema_matches",
    "stream_path",
    "table_path",
    "write_parquet",
    "write_single_csv",
]
