"""The clean layer: flat match, player and delivery tables with repaired keys."""
