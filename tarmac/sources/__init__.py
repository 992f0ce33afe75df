"""Readers for the stored tables and raw inputs, and the sinks the jobs write to."""
