"""DataFrame operators: cleaning, history runs, dimensions, checks, intervals, upserts."""
