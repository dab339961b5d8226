"""Readers and writers: landed bars, dimensions, wide downloads and layers."""
