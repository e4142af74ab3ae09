"""End-to-end jobs that chain operators and persist the results.

Each job takes its inputs and an output location, and writes named tables or folders under that
location. Rerunning a job overwrites them.
"""
