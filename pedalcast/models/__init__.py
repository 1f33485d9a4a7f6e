"""Per-group model fitting helpers run inside Spark tasks (one system or fold per call)."""
