"""Readers and writers: declared-schema table scans, files, JDBC and sinks."""
