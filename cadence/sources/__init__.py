"""Readers for broker record logs and the track catalog."""
