"""DataFrame operators: cleaning, features, summaries, insights, zones, models."""
