"""Column expressions shared by all jobs. None of them raises on malformed input."""
