"""Column helpers: null tokens, number parsing, file-name parts, region slugs and labels."""
