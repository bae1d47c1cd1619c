"""Third-party well data for benchmarking against other operators."""
