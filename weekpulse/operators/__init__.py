"""DataFrame-in, DataFrame-out transforms: retention, pairs, activity, quality, estimates."""
