"""Operators: DataFrame-to-DataFrame steps of the archive's pipelines."""
