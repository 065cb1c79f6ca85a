"""Composition of the layers: the lazy chain, the layer writers and the runnable jobs."""
