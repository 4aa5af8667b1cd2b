"""Sources and sinks: landing snapshots, lake tables, catalog registration, the
relational warehouse, object listings and CSV export."""
