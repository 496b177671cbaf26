"""Sketches and samples for cases where exact queries over the full log or inventory are too expensive."""
