"""End-to-end recharge reports.

* ``reports``        - each report as a function of DataFrames (log lines or
  the landed table, the province list, the serving table) and parameters
* ``tables``         - the same reports as jobs over a folder of Parquet tables
* ``reference_sql``  - DuckDB SQL stating what each batch report returns
* ``cli``            - the command line (``python -m chargewatch``)
"""
