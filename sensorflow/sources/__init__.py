"""Input readers, parsed readings and quarantines, ordered collections and the reading generator."""
