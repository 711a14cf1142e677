"""Analyses of the stored log and the area feeds, implemented as DataFrame transformations.

Ids are compared as exact strings, so ``''`` and placeholder ids are treated as regular devices, areas
and advertisers, and can cause heavy data skew. Events are therefore always counted first, with partial
aggregation; window functions run only over those counts, on partitions bounded by the number of dates
or the size of a code list.
"""
