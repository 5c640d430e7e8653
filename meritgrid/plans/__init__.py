"""Indicator and scorecard jobs built from the operators."""
