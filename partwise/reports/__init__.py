"""Reports as DataFrame transformations. Partition pruning applies when given a table scan.

Unless documented otherwise, rows are not deduplicated, strings are compared exactly, nulls form
their own group, and a sum over no values is null.
"""
