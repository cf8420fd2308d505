"""Continuously running versions of the mention-count, bar-volume and scrub jobs."""
