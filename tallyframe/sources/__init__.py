"""Raw extracts: where they are read from and how their cells are typed."""
