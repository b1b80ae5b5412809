"""Operators: DataFrame-to-DataFrame jobs over a ``Tables`` bundle."""
