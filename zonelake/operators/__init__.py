"""Reusable table operators; each takes and returns DataFrames and names its columns by argument."""
