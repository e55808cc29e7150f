"""Column expressions shared by the jobs: rounding, ratios, cleaning, binning, labels."""
