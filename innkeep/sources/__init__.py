"""Readers: the hotel topic, booking files and JSON schema inference."""
