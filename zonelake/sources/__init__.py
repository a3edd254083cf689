"""Readers and writers: raw payloads, dated snapshots, zone tables and databases."""
