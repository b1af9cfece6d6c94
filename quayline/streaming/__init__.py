"""Structured Streaming jobs for the load pipeline.

Each job is a class bound to an output root. ``start`` takes streaming DataFrames from any source, and ``result`` reads
the output written so far. Checkpoints are stored under the root, so a restarted job resumes where it left off.
"""
