"""Operators on any DataFrame or ``Examples``: block assignment, sampling, gradients, training and scoring."""
