"""The storm-impact analysis, wired from the operators."""
