"""Scans, snapshot landing and file sinks."""
