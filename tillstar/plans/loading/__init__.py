"""Warehouse loading and end-to-end pipelines from raw input to published reports."""
