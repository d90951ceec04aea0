"""Composed plans: the derived-table graph, per-query entry points and the stage jobs."""
