"""Structured Streaming versions of the jobs: bookings and hotel messages as streams."""
