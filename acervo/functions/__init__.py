"""Column expressions and per-row helpers shared by the jobs."""
