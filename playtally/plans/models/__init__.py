"""Models trained on viewing data. Each trains on data before a cutoff, leaving later data as a holdout set."""
