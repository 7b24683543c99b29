"""Batch jobs that compose operators into restartable warehouse transactions."""
