"""Storage layer: atomically committed output folders and scratch space."""
