"""Code repository listings: data cleaning, ranking and tracking over time."""
