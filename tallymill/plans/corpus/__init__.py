"""Word counts over a text corpus."""
