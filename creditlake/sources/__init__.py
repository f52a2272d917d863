"""Sources and sinks: declared schemas, configured scans, seeds and table writes."""
