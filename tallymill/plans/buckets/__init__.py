"""Jobs for buckets of crawled files: object listing, latest snapshot lookup and bucket sync."""
