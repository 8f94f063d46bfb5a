"""The catalogue's streaming jobs.

Each job ingests the files that have arrived since its last run with the same ``output`` folder, and
returns its stored result. Data may arrive arbitrarily late, so jobs keep their state in keyed tables
instead of using watermarks. State and checkpoints are stored in a subfolder named after the job.
"""
