"""Compact, mergeable sketches for approximate queries over a large history, with known error bounds."""
