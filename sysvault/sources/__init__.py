"""Readers of the loader's inputs: file listings, raw lines and warehouse tables."""
