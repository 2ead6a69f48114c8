"""Query plans over the ledger tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``vault_entries.parquet``, ``vault_master.parquet`` and
``raw_csv_lines.parquet``. Plans that write files put them under the session's
shared folder (see ``coffer.session``) and return what they read back.
"""
