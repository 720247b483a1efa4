"""Current and historical placements of each work, and its rank in the recommended tour."""
