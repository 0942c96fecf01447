"""Text preprocessing for language model training. Nothing else in Daybook depends on this package."""
