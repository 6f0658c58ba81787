"""Readers and writers for wire formats, landing zone payloads and stored tables."""
