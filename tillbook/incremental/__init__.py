"""Update stored tables from incremental loads of new and changed rows.

The raw tables are the initial load. Later loads contain full rows, which replace all earlier rows
with the same id. Each stored table commits a fingerprint of each applied load atomically with the
data. This lets an interrupted job resume without skipping a load or applying one twice, and
detect a load that has grown or changed since it was applied.
"""
