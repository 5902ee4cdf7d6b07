"""Data quality checks for the sources. Each returns its findings as rows, without raising errors or removing data."""
