"""Query patterns shared by operators: checkpoints, skew joins, ranking and graph algorithms."""
