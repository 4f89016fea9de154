"""Readers and writers: delivered extracts, snapshot tables, exports and dashboard feeds."""
