"""End-to-end reports and loads, one module per workload.

Functions named ``<report>(...)`` take DataFrames and parameters; functions
named ``run_<report>(spark, folder)`` read the workload's tables from a folder
of Parquet tables and return the report as a lazy DataFrame.
"""
