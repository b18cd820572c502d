"""Sinks: streaming appends, partitioned writes, compaction, exports and the catalog."""

from citypulse.sinks.catalog import (
    DEFAULT_DATABASE,
    add_columns,
    create_database,
    list_tables,
    register_table,
)
from citypulse.sinks.files import (
    claim_sink,
    compact,
    export_files,
    export_jdbc,
    overwrite_partitions,
    start_append_stream,
    with_event_date,
    write_partitioned,
)

__all__ = [
    "DEFAULT_DATABASE",
    "add_columns",
    "claim_sink",
    "compact",
    "create_database",
    "export_files",
    "export_jdbc",
    "list_tables",
    "overwrite_partitions",
    "register_table",
    "start_append_stream",
    "with_event_date",
    "write_partitioned",
]
