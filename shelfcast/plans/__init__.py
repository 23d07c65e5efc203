"""End-to-end batch jobs. Each composes operators and models and writes its outputs under a given path."""
