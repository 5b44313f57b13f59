"""Sinks: exact-key object writes, single-file CSV publishing and queue folders."""
