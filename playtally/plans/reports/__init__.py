"""Daily and monthly tables and extracts, and the nightly run that produces them."""
