"""Road network algorithms: neighbourhoods, connected components of congestion, and routing."""
