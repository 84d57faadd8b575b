"""Approximate queries backed by compact sketches with known error bounds."""
