"""End-to-end jobs of the lake."""
