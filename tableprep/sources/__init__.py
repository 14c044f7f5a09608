"""Readers, writers and output locations."""

from tableprep.sources.readers import (
    name_blank_headers,
    plain_header_names,
    read_by_format,
    read_csv,
    read_csv_inferred,
    read_csv_multiline,
    read_jdbc_where_in,
    read_json_lines,
    read_named_table,
    read_rows_where_in,
    read_table,
    read_text,
    read_xml,
    table_path,
)
from tableprep.sources.sinks import (
    ensure_not_input,
    merge_into_jdbc,
    merge_sql,
    write_csv,
    write_jdbc_append,
    write_jdbc_overwrite,
    write_parquet,
)
from tableprep.sources.storage import cut_lineage, new_folder, work_root

__all__ = [
    "cut_lineage",
    "ensure_not_input",
    "merge_into_jdbc",
    "merge_sql",
    "name_blank_headers",
    "new_folder",
    "plain_header_names",
    "read_by_format",
    "read_csv",
    "read_csv_inferred",
    "read_csv_multiline",
    "read_jdbc_where_in",
    "read_json_lines",
    "read_named_table",
    "read_rows_where_in",
    "read_table",
    "read_text",
    "read_xml",
    "table_path",
    "work_root",
    "write_csv",
    "write_jdbc_append",
    "write_jdbc_overwrite",
    "write_parquet",
]
