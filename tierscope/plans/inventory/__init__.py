"""Inventory analyses: folder hierarchy, changes between deliveries, and duplicate detection."""
