"""Sources and sinks: declared feed schemas, the partitioned snapshot store, CSV and JSON."""
