"""Structured Streaming jobs: a running route price summary and continuous curation of landed files."""
