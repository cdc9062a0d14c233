"""The consumption layer: a star schema with six dimensions and the match and delivery fact tables."""
