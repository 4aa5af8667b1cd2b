"""Streaming refresh of the lake when a new landing day arrives."""
