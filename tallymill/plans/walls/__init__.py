"""Flatten nested JSON dumps of social network walls and report on post engagement."""
