"""Structured Streaming jobs over the live sales feed.

The same decoding and validation as the batch jobs run on streaming
DataFrames. Aggregates are watermarked so their state is evicted once a window
can no longer change, and every sink is restartable from its checkpoint
without losing or repeating rows.
"""
