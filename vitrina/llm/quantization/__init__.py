"""Product quantisation of vectors, with exact k-means iterations accelerated by metric trees."""
