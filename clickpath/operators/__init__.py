"""Reusable DataFrame-to-DataFrame building blocks: sequences, funnels, experiments, graphs, attribution."""
