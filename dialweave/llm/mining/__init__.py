"""Hard negative mining for contrastive training.

``multi_index`` searches a single shard, ``atlas`` routes queries to shards, and ``negatives`` mines a whole table.
"""
