"""Column expressions for names, coordinates, similarity, scores, labels and timestamps."""
