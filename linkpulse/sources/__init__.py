"""Sources and sinks: stored tables, CSV logs, topics and snapshot tables."""
