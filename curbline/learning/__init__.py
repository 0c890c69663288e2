"""Models fitted to labelled examples or to the street data."""
