"""Data profiles of the typed telemetry and failure labels, used to justify the cleaning rules."""
