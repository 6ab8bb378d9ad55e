"""Analyses of readings, channels, titles and viewers.

Each analysis is a function from DataFrames to a DataFrame. Its ``run_`` entry point takes a session and
the input directory, loads the required tables and runs the analysis. Argument names indicate the
expected processing stage: ``raw`` is unparsed text, ``readings`` are cleaned, and ``audience`` is the
cleaned and enriched readings that meet the minimum view count for reporting.
"""
