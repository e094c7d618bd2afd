"""DataFrame-to-DataFrame operators: conform, upsert, counts, engagement, quality, approximations."""
