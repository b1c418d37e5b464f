"""Deterministic statistical models built on top of the marts."""
