"""Column expressions shared by the jobs: normal tails, tick parsing, smoothing, tokens."""
