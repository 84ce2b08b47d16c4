"""Column-level helpers: lenient parsers and per-group numeric kernels."""
