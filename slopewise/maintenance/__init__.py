"""Update stored tables incrementally, without a full rebuild. All operations are idempotent."""
