"""Payment-level and user-level features, with heuristic trait scores and proxies."""
