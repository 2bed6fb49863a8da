"""Business logic as DataFrame-to-DataFrame steps: cleaning, reports, FX, rent index, merges, models."""
