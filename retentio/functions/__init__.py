"""Scalar column functions."""

from retentio.functions import columns

__all__ = ["columns"]
