"""Listening analytics over a play log and a song catalogue."""
