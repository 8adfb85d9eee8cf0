"""Tables updated incrementally from streams of order lines, line updates and CSV files.

Corrections can arrive months late and must still be applied, so these streams use no watermarks.
Their state grows with the number of keys and is stored off-heap in RocksDB.
"""
