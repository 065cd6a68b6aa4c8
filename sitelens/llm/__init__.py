"""Text-corpus operators for preparing training data: counting, cleaning, deduplicating, scoring and packing."""
