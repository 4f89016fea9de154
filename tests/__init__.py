"""Tests of the retention jobs."""
