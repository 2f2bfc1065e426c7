"""DataFrame transformations. None of them requires a series to fit in a single task."""
