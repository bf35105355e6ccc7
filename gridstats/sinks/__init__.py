"""Outputs: named CSV report files, versioned tables and the time-series point store."""
