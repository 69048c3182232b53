"""K-means clustering and nearest-centre search."""
