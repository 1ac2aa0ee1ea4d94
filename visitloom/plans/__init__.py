"""Restartable batch jobs that chain the operators and persist the results."""
