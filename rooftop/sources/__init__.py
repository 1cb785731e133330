"""Utilities for reading inputs and publishing results."""
