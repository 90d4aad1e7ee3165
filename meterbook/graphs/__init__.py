"""Graph jobs: connected components, plus PageRank and travel times on the location graph."""
