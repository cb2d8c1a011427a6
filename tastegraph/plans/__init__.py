"""Composed jobs: the hybrid predictor and one function per published query over a table folder."""
