"""Sources and sinks: typed table scans, layout conformance, seeding and CSV exports."""
