"""Text preprocessing for language model training: filtering, deduplication, scanning, archiving and packing.

The operators take DataFrames, read only their documented columns, and allow extra columns in the input.
"""
