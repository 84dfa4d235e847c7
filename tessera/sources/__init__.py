"""Readers and writers: declared-schema CSV, nested issue JSON, spreadsheet
workbooks, external warehouses over JDBC, and table sinks."""
