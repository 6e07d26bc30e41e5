"""Streaming checks that incrementally update a stored result as rows arrive."""
