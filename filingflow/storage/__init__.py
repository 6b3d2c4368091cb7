"""Output storage: tables, CSV exports, the mirror folder and scratch space."""
