"""Operators that prepare text for training language models: near-duplicate
removal, mixing, extraction, formatting, packing, scoring, search and scans."""
