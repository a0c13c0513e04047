"""DataFrame-to-DataFrame transformations.

Terminology:

- *reports*: raw sales records as ingested, which may be duplicated, incomplete or late-arriving.
- *daily sales* (or *days*): the daily history, one row per SKU and date. Rows per SKU are bounded
  by the date range regardless of sales volume, so per-SKU windows and arrays are always built over
  daily sales rather than raw reports.
- *requests*: valid forecast requests, as returned by `requests.get_valid_requests`.
"""
