"""Column expressions: names, keys, URLs, safe math, parsers and text splitting."""
