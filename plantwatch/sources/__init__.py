"""Sources and sinks: topics, the point store, named tables and CSV export."""
