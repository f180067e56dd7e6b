"""Every job and report as one function of a session and a data folder.

Those that write take an ``output`` folder; see :class:`lapsewatch.sources.warehouse.Warehouse`.
Called with nothing else they make a dry run: a fixed clock, stand-ins for the outside services and
a new output folder. Each ``*_sql`` module states the results of its neighbour in DuckDB's SQL.
"""

# 2024-01-01 00:00:00 UTC.
DRY_RUN_AS_OF = 1_704_067_200
