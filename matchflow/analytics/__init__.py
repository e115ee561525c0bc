"""Reports on points, matches and players, computed from the bronze tables and the raw source documents."""
