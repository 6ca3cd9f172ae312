"""DataFrame transformations for the rating prediction pipeline."""
