"""DataFrame-in, DataFrame-out operators: normalization, merges, marts, ranks and checks."""
