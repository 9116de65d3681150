"""Sources and sinks: declared-schema readers, table stores, text files."""
