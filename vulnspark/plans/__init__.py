"""Batch jobs and analyses. Analyses transform DataFrames into a DataFrame; jobs modify a store."""
