"""Resumable end-to-end pipeline runs, from the inputs to an output folder."""
