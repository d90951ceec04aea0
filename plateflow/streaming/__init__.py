"""Continuous versions of the session, activity, first-stage and alert jobs."""
