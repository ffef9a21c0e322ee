"""Text formats of adjacency lists and saved ranking states, and file checks."""
