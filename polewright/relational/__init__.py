"""Domain-independent joins, ranking and connected components that tolerate data skew."""
