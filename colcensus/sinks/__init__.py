"""Renderers (JSON objects, ``word: count`` lines) and the keyed result store."""
