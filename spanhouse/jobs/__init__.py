"""Staffing warehouse jobs, built from the library's operators.

Each job takes a session and the directory containing the staffing tables, and returns its result.
Jobs that write also accept a ``warehouse_dir``, which defaults to an empty warehouse in the
cluster's shared directory. The input directory is never modified.

Where a job can be expressed in plain SQL, the query is stored alongside it under the same name.
"""
