"""hourlake: Spark jobs for hourly air-quality and weather station data.

The library catalogues stations, reads landed files and poller payloads,
cleans and pivots readings, joins feeds by station and hour, maps stations
to nearby weather stations, audits data quality and keeps a keyed serving
table current through batch and Structured Streaming merges.

Every job is a function of DataFrames (``operators``), a reader or writer
(``sources`` and ``sinks``), or a whole job over a folder of Parquet tables
(``plans``).  Column helpers live in ``functions`` and the streaming loaders
in ``streaming``.
"""

__all__ = ["session", "schemas"]
