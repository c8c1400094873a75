"""Sketches and samples that approximate queries run too often to compute exactly."""
