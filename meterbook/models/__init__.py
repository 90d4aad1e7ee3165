"""Models trained on cleaned trip data.

Each model is fitted from aggregates, so training is deterministic, uses every trip, and takes a small,
fixed number of passes regardless of dataset size.
"""
