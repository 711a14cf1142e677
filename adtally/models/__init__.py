"""Models trained on the event log. Each is fitted to aggregated counts, so the log is scanned once."""
