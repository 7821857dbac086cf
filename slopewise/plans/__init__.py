"""Execution strategies for distributing the work on Spark.

``layout``     chooses the partition count for a sort and balances the partitions regardless of key skew.
``pieces``     partitions a table, summarises each partition and merges the results with a tree reduction.
``runs``       represents a task's rows as a matrix, split into runs for vectorized NumPy processing.
``summaries``  defines how a run of examples is aggregated and how two partial aggregates are merged.
``moments``    computes sufficient statistics for every mean gradient and loss, in one scan for all epochs.
``resampling`` computes those statistics for many resamples with replacement at once.
``affine``     composes a run of per-row updates into one affine map to parallelize ordered gradient descent.
``chain``      stores the maps of many blocks on the executors and applies their ordered partitions in parallel.
``packing``    stores sorted examples compactly for multi-pass workloads.
``relay``      passes a model sequentially between tasks for optimizers whose updates cannot be composed.
``parareal``   parallelizes Adagrad by estimating initial states and correcting them until they converge.
``shards``     partitions categorical rows to minimise data transfer between the rows and their weights.
``batches``    limits the size of the Arrow batches that Spark sends to Python, regardless of row size.
``joins``      provides current and as-of lookups by key, without sending a hot key to a single task.
"""
