"""Metrics computed from bounded-size summaries, for when shuffling every device is too expensive."""
