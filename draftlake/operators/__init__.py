"""DataFrame transformations for cleaning, datasets, statistics, recommendations and evaluation."""
