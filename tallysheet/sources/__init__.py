"""Typed scans, uploads, sinks and versioned table writes."""
