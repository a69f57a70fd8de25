"""Typed scans, request-log parsing, JDBC snapshots, the snapshot store and JSON export."""
