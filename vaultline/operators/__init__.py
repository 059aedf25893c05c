"""Reusable DataFrame operators: snapshots, intervals, positions, dimensions."""
