"""Column expressions: interchange encoding and decoding, tree-path helpers."""
