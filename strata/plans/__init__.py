"""Plans for the taxi-trip lake: the preset, the analysis, the dashboard and the
jobs that write each layer.  Functions named after a report take a session and
the folder holding the landed tables."""
