"""Multi-step plans: department summary and its comparisons, corrections and record history."""
