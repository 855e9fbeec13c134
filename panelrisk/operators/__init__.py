"""Reusable DataFrame transformations. Inputs must follow the schemas in ``panelrisk.sources.schemas``."""
