"""DataFrame-to-DataFrame transformations.

Terminology: *rows* are all records ever inserted into a bar table. *Bars* are the deduplicated, current records: the
row with the highest ``ingest_seq`` for each key. Operators take rows unless documented otherwise.

Tables can be heavily skewed towards one symbol or the duplicates of one bar, so rows are pre-aggregated by key within
each task before any wider grouping. After that, minute-level windows span only a day or a week of one symbol, and
windows or arrays over a symbol's full history have one entry per day or week. Both are bounded by the date range,
regardless of table size.
"""
