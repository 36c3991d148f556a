"""``DataFrame -> DataFrame`` transforms.

Most start no action, so the same function serves a batch table and a streaming query. The
iterative and multi-consumer ones (consecutive positions, product components, rating offsets,
near copies, text models) checkpoint intermediate results to the shared checkpoint folder, so
they run jobs when called and take batch input.
"""
