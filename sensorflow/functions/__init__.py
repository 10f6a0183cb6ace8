"""Column functions: the reading line rule and text and number formatting."""
