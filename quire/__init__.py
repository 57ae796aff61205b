"""quire: bulk catalogue work for digital libraries as Spark DataFrame jobs.

Spreadsheet-style input sheets are cleaned, decoded into typed nested
columns, validated into an ``issues`` table, resolved against controlled
vocabularies and parent records with joins, applied to Parquet catalogue
snapshots, and exported again as CSV or JSON.

Subpackages:

* ``quire.functions`` - Column expressions (cleaning, parsing, validation).
* ``quire.sources`` - readers for sheets, workbooks, archives and entity JSON.
* ``quire.operators`` - table-level operators (decode, resolve, check, change).
* ``quire.streaming`` - Structured Streaming jobs over the ledger and sheets.
* ``quire.plans`` - ready-made jobs over a folder of catalogue tables.
"""

__version__ = "0.1.0"
