"""Jobs that modify stored tables.

Each takes a `Run` as its first argument and is invoked through `warehouse.run(job, ...)`.
"""
