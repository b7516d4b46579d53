"""DataFrame transformations.

Two rules keep group sizes bounded regardless of data skew:

* Price points are never collected into one group per coin. They are reduced with partial aggregation,
  or sorted within short time buckets (:mod:`~tickloom.operators.ordered`).
* Daily rows may be collected per coin, because the number of days bounds the group size. Coins are
  never collected per date; they are ranked in range partitions (:mod:`~tickloom.operators.ranking`)
  and paired in tiles (:mod:`~tickloom.operators.pairs`).
"""
