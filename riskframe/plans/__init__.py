"""Jobs that persist their results. Each is safe to rerun or restart after an interruption."""
