"""Warehouse jobs: each takes a session and the folder holding the tables.

Every job reads whole tables from ``tables_dir`` and returns a DataFrame. Jobs that
maintain warehouse state also write it under the shared work folder (see
``nightload.session.work_dir``), keyed by run id, so a rerun replaces its own output.
"""
