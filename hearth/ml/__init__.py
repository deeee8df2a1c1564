"""The regressor: a small dense network, its training across executors, and scoring."""
