"""Domain jobs: retail KPIs, the star-schema load, issue cycle time, service calls,
contact cleaning, profiling and statistics. Each ``<name>(spark, folder)``
function reads the raw tables from ``folder`` and returns a DataFrame.
"""
