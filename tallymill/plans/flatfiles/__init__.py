"""Jobs over raw CSV lines: hotel reviews, coin prices and video game sales."""
