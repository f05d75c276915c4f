"""DataFrame transformations with no dependency on the system clock or storage paths.

A *panel* has at most one row per ``date`` and ``ba_code``. Logs can hold any number of rows per
series, so they are reduced by aggregations with map-side combine. Windows and per-series arrays
are used only on panels, where the date range bounds the length of a series.
"""
